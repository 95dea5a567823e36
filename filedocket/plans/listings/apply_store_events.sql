WITH last_event AS {{stream_listing_upsert}},
starting AS (
  SELECT DISTINCT ON (file_key) *
  FROM archive_baseline
  WHERE file_key IS NOT NULL
  ORDER BY last_modified DESC NULLS LAST, file_size DESC NULLS LAST,
           district NULLS LAST, file_type NULLS LAST, file_name NULLS LAST
)
SELECT *, 'baseline' AS origin FROM starting ANTI JOIN last_event USING (file_key)
UNION ALL
SELECT district, file_type, file_name, event_time, file_key, file_size, 'event'
FROM last_event
WHERE NOT is_deleted
