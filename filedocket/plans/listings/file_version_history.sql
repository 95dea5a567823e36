SELECT file_key,
       count(*) FILTER (event_kind = 'put') OVER history AS version_no,
       event_id,
       file_size,
       event_time AS valid_from,
       lead(event_time) OVER history AS valid_to,
       lead(event_kind) OVER history AS ended_by
FROM (SELECT DISTINCT * FROM archive_events WHERE event_kind IN ('put', 'delete'))
WINDOW history AS (PARTITION BY file_key ORDER BY event_time, event_id)
QUALIFY event_kind = 'put'
