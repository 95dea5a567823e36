WITH runs AS (
  SELECT DISTINCT CAST(date_trunc('month', last_modified) AS DATE) AS run_month,
                  run_month + INTERVAL 1 MONTH AS run_end
  FROM import_listing
), winner AS (
  SELECT DISTINCT ON (run_month, district, file_type) *
  FROM runs
  JOIN {{confirmations import_listing}} ON marker_at < run_end
  ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST
)
SELECT run_month, district, file_name, file_type, last_modified, file_key
FROM winner
WHERE district NOT IN ('admin_a', 'admin_b')
  AND NOT EXISTS (
    SELECT 1 FROM {{feed_loads import}} AS entry
    WHERE entry.file_key IS NOT DISTINCT FROM winner.file_key
      AND (entry.loaded_at IS NULL OR entry.loaded_at < winner.run_end)
  )
