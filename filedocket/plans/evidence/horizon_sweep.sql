WITH horizons AS (SELECT CAST(range AS INTEGER) AS horizon_months FROM range(13)),
followed AS (
  SELECT upload.*, min(date_diff('month', upload.last_modified, marker.last_modified)) AS month_gap
  FROM archive_listing AS upload
  JOIN archive_listing AS marker
    ON marker.district = upload.district AND marker.last_modified > upload.last_modified
  WHERE upload.file_type IN ('student', 'course_grade')
    AND upload.district NOT IN ('admin_a', 'admin_b')
    AND marker.file_type = 'legacy_transcript'
  GROUP BY ALL
), confirmed AS (
  SELECT horizon_months,
         row_number() OVER (
           PARTITION BY horizon_months, district, file_type
           ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST
         ) = 1 AS wins,
         EXISTS (SELECT 1 FROM {{feed_loads archive}} AS entry
                 WHERE entry.file_key IS NOT DISTINCT FROM followed.file_key) AS loaded
  FROM horizons
  JOIN followed ON month_gap <= horizon_months
)
SELECT horizon_months,
       count(wins) AS confirmed_files,
       count(*) FILTER (wins) AS winners,
       count(*) FILTER (wins AND NOT loaded) AS pending_files
FROM horizons
LEFT JOIN confirmed USING (horizon_months)
GROUP BY horizon_months
