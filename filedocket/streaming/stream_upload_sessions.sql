WITH puts AS (
  SELECT *,
         event_time > lag(event_time) OVER (PARTITION BY district ORDER BY event_time) + INTERVAL 30 MINUTE
           AS after_pause
  FROM (SELECT DISTINCT * FROM archive_events WHERE event_kind = 'put' AND district IS NOT NULL)
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY district ORDER BY event_time) AS session_no
  FROM puts
)
SELECT district,
       min(event_time) AS session_start,
       max(event_time) AS session_end,
       count(*) AS uploads,
       count(*) FILTER (file_type IN ('student', 'course_grade')) AS data_files,
       coalesce(max(event_time) FILTER (file_type = 'legacy_transcript'), '-infinity')
         > coalesce(max(event_time) FILTER (file_type IN ('student', 'course_grade')), '-infinity')
         AS closed_by_marker
FROM numbered
GROUP BY district, session_no
