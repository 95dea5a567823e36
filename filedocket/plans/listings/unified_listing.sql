SELECT * EXCLUDE (feed), feed AS bucket_type
FROM {{all_listings}}
WHERE file_type IN ('student', 'course_grade', 'legacy_transcript') AND district NOT IN ('admin_a', 'admin_b')
