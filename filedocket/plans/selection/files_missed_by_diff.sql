WITH unchanged AS (
  SELECT * FROM archive_listing WHERE file_type IN ('student', 'course_grade')
  INTERSECT
  SELECT * FROM archive_baseline
)
SELECT unchanged.*, min(marker.last_modified) AS marker_at
FROM unchanged
JOIN archive_listing AS marker
  ON marker.district = unchanged.district AND marker.last_modified > unchanged.last_modified
WHERE marker.file_type = 'legacy_transcript'
  AND NOT EXISTS (
    SELECT 1 FROM archive_baseline AS earlier
    WHERE earlier.file_type = 'legacy_transcript'
      AND earlier.district = unchanged.district
      AND earlier.last_modified > unchanged.last_modified
  )
GROUP BY ALL
