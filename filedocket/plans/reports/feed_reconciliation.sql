WITH per_feed AS (
  SELECT file_key, feed, min(last_modified) AS first_at, max(file_size) AS largest
  FROM {{all_listings}}
  WHERE file_type IN ('student', 'course_grade') AND file_key IS NOT NULL
  GROUP BY ALL
)
SELECT file_key,
       string_agg(feed, ',' ORDER BY list_position(['review', 'import', 'archive'], feed)) AS feeds,
       min(first_at) FILTER (feed = 'review') AS review_at,
       min(first_at) FILTER (feed = 'import') AS import_at,
       min(first_at) FILTER (feed = 'archive') AS archive_at,
       count(DISTINCT largest) > 1 AS sizes_differ
FROM per_feed
GROUP BY file_key
