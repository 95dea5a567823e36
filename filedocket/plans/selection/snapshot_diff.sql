SELECT * FROM archive_listing WHERE file_type IN ('student', 'course_grade', 'legacy_transcript')
EXCEPT
SELECT * FROM archive_baseline
