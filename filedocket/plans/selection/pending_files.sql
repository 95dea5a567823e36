SELECT district, file_name, file_type, last_modified, file_key, 'import' AS bucket_type
FROM {{pending_rows import}}
