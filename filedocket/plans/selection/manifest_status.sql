SELECT feed, file_count, CASE WHEN file_count = 0 THEN 'end process' END AS status
FROM {{pending_counts import}}
