SELECT date_trunc('hour', event_time) AS window_start,
       file_type,
       count(*) FILTER (NOT late) AS uploads,
       CAST(coalesce(sum(file_size) FILTER (NOT late), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (late) AS late_uploads
FROM (SELECT DISTINCT *, queued_at > event_time + INTERVAL 24 HOUR AS late FROM archive_events)
WHERE event_kind = 'put'
GROUP BY ALL
