SELECT file_key,
       min(last_modified) AS uploaded_at,
       min(loaded_at) AS loaded_at,
       (epoch_us(min(loaded_at)) - epoch_us(min(last_modified))) / 1000000 AS latency_seconds
FROM import_listing
JOIN {{feed_loads import}} USING (file_key)
WHERE file_type IN ('student', 'course_grade') AND last_modified IS NOT NULL AND loaded_at IS NOT NULL
GROUP BY file_key
