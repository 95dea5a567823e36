SELECT feed, file_key, last_loaded_at,
       max(last_modified) AS newest_at,
       count(DISTINCT last_modified) AS missed_versions
FROM {{all_listings}}
JOIN (SELECT feed, file_key, max(loaded_at) AS last_loaded_at FROM {{all_loads}} GROUP BY ALL)
  USING (feed, file_key)
WHERE file_type IN ('student', 'course_grade') AND last_modified > last_loaded_at
GROUP BY ALL
