WITH listed AS (
  SELECT *,
         max(last_modified) OVER (PARTITION BY feed) AS feed_time,
         max(last_modified) FILTER (file_type = 'legacy_transcript')
           OVER (PARTITION BY feed, district) AS last_marker_at
  FROM (SELECT DISTINCT * FROM {{all_listings}} WHERE last_modified IS NOT NULL)
)
SELECT feed,
       district,
       count(*) AS waiting_files,
       min(last_modified) AS oldest_waiting_at,
       max(last_modified) AS newest_waiting_at,
       last_marker_at,
       count(*) FILTER (date_diff('month', last_modified, feed_time) > 6) AS expired_files
FROM listed
WHERE file_type IN ('student', 'course_grade')
  AND district NOT IN ('admin_a', 'admin_b')
  AND NOT coalesce(last_marker_at > last_modified, false)
GROUP BY ALL
