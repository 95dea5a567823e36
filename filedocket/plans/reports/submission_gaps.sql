WITH listed AS (
  SELECT DISTINCT * FROM archive_listing WHERE district IS NOT NULL AND last_modified IS NOT NULL
), gaps AS (
  SELECT district,
         last_modified AS gap_start,
         lead(last_modified) OVER (PARTITION BY district ORDER BY last_modified) AS gap_end,
         CAST(date_diff('month', gap_start, gap_end) AS INTEGER) AS gap_months
  FROM listed
  WHERE file_type = 'legacy_transcript'
)
SELECT gaps.*,
       count(upload.last_modified) AS gap_files,
       count(*) FILTER (date_diff('month', upload.last_modified, gap_end) > 6) AS expired_files
FROM gaps
LEFT JOIN (FROM listed WHERE file_type IN ('student', 'course_grade')) AS upload
  ON upload.district = gaps.district AND upload.last_modified >= gap_start AND upload.last_modified < gap_end
WHERE gap_months > 6
GROUP BY ALL
