WITH first_keys AS (SELECT DISTINCT file_key FROM {{feed_loads import}}),
pending AS {{pending_rows import}},
second_keys AS (SELECT file_key FROM first_keys UNION SELECT file_key FROM pending),
runs (run_no, ledger_keys, file_count) AS (
  SELECT 1, (SELECT count(*) FROM first_keys), (SELECT count(*) FROM pending)
  UNION ALL
  SELECT 2, (SELECT count(*) FROM second_keys), 0
)
SELECT *, CASE WHEN file_count = 0 THEN '"end process"' END AS message
FROM runs
