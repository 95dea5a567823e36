SELECT district, file_name, file_type, last_modified, file_key, 'archive' AS bucket_type,
       CASE WHEN last_modified > max(loaded_at) THEN 'rewritten'
            WHEN bool_and(NOT qa_passed) THEN 'failed_qa' END AS reason
FROM {{winning_rows archive_listing}}
JOIN {{feed_loads archive}} USING (file_key)
WHERE district NOT IN ('admin_a', 'admin_b')
GROUP BY district, file_name, file_type, last_modified, file_key
HAVING reason IS NOT NULL
