WITH ranked AS {{rank_oldest_first}},
counted AS (
  SELECT upload.* EXCLUDE (rank_row),
         count(partner.rank_row) AS partners,
         count(*) FILTER (partner.file_type = 'legacy_transcript') AS marker_partners,
         max(partner.rank_row) FILTER (partner.file_type = 'legacy_transcript') AS max_marker_rank
  FROM ranked AS upload
  LEFT JOIN ranked AS partner
    ON partner.district = upload.district
   AND (upload.file_type = 'student' OR partner.last_modified > upload.last_modified)
  WHERE upload.file_type IN ('student', 'course_grade')
  GROUP BY ALL
)
SELECT *, CASE WHEN marker_partners > 0 OR district IS NULL THEN 'valid' ELSE 'invalid' END AS is_transcript
FROM counted
WHERE file_type = 'student' OR partners > 0
