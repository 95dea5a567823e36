SELECT DISTINCT ON (file_key)
       file_key, event_id, event_time, district, file_type, file_name, file_size,
       event_kind = 'delete' AS is_deleted
FROM archive_events
WHERE event_kind IN ('put', 'delete')
ORDER BY event_time DESC, event_id DESC
