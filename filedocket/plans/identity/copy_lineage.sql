WITH RECURSIVE first_puts AS (
  SELECT DISTINCT ON (file_key) file_key, copied_from AS parent
  FROM archive_events
  WHERE event_kind = 'put'
  ORDER BY event_time, event_id
), copies AS (
  SELECT * FROM first_puts WHERE parent IS NOT NULL
), descent (file_key, root_key, hops) AS (
  SELECT file_key, parent, CAST(1 AS BIGINT) FROM copies WHERE parent NOT IN (SELECT file_key FROM copies)
  UNION ALL
  SELECT copies.file_key, root_key, hops + 1 FROM descent JOIN copies ON copies.parent = descent.file_key
)
SELECT file_key,
       root_key,
       hops,
       CASE WHEN root_key IS NOT NULL
            THEN EXISTS (SELECT 1 FROM {{feed_loads archive}} AS entry WHERE entry.file_key = root_key)
       END AS root_loaded
FROM copies
LEFT JOIN descent USING (file_key)
