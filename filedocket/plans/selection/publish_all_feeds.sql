SELECT *, CASE WHEN file_count = 0 THEN 'end process' END AS status
FROM ({{pending_counts archive}} UNION ALL {{pending_counts import}} UNION ALL {{pending_counts review}})
