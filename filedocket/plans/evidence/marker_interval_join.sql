SELECT upload.*,
       count(*) FILTER (partner.file_type = 'legacy_transcript') AS valid_pairs,
       count(*) FILTER (partner.file_type IS DISTINCT FROM 'legacy_transcript') AS invalid_pairs,
       max(partner.last_modified) FILTER (partner.file_type = 'legacy_transcript') AS last_marker_at
FROM (SELECT DISTINCT * FROM archive_listing WHERE file_type IN ('student', 'course_grade')) AS upload
JOIN archive_listing AS partner
  ON partner.district = upload.district AND partner.last_modified > upload.last_modified
WHERE date_diff('month', upload.last_modified, partner.last_modified) <= 6
GROUP BY ALL
