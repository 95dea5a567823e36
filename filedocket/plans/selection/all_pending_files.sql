SELECT district, file_name, file_type, last_modified, file_key, 'archive' AS bucket_type FROM {{pending_rows archive}}
UNION ALL
SELECT district, file_name, file_type, last_modified, file_key, 'import' FROM {{pending_rows import}}
UNION ALL
SELECT district, file_name, file_type, last_modified, file_key, 'review' FROM {{pending_rows review}}
