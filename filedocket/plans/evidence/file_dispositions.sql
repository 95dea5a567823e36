WITH winner AS {{winning_rows archive_listing}},
facts AS (
  SELECT listed.*,
         (SELECT min(marker.last_modified) FROM archive_listing AS marker
          WHERE marker.file_type = 'legacy_transcript'
            AND marker.district = listed.district
            AND marker.last_modified > listed.last_modified) AS marker_at,
         EXISTS (SELECT 1 FROM winner WHERE winner IS NOT DISTINCT FROM listed) AS wins,
         EXISTS (SELECT 1 FROM {{feed_loads archive}} AS entry
                 WHERE entry.file_key IS NOT DISTINCT FROM listed.file_key) AS loaded
  FROM (SELECT DISTINCT * FROM archive_listing) AS listed
)
SELECT * EXCLUDE (marker_at, wins, loaded),
       CASE WHEN file_type = 'legacy_transcript' THEN 'marker'
            WHEN file_type IS NULL OR file_type NOT IN ('student', 'course_grade') THEN 'other_type'
            WHEN district IS NULL THEN 'no_district'
            WHEN district IN ('admin_a', 'admin_b') THEN 'excluded'
            WHEN last_modified IS NULL THEN 'no_time'
            WHEN marker_at IS NULL THEN 'no_later_marker'
            WHEN date_diff('month', last_modified, marker_at) > 6 THEN 'marker_too_late'
            WHEN NOT wins THEN 'superseded'
            WHEN loaded THEN 'already_loaded'
            ELSE 'pending' END AS disposition
FROM facts
