-- The pending files of feed {0}, with all listing columns.
SELECT *
FROM {{winning_rows {0}_listing}} AS winner
WHERE district NOT IN ('admin_a', 'admin_b')
  AND NOT EXISTS (
    SELECT 1 FROM {{feed_loads {0}}} AS entry WHERE entry.file_key IS NOT DISTINCT FROM winner.file_key
  )
