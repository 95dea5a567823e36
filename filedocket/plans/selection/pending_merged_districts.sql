WITH merged AS (
  SELECT * REPLACE (regexp_replace(district, '([^0-9])[0-9]+$', '\1') AS district), district AS source_district
  FROM archive_listing
), winner AS (
  SELECT DISTINCT ON (district, file_type) *
  FROM {{confirmations merged}}
  ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST,
           source_district
)
SELECT district, file_name, file_type, last_modified, file_key, source_district, 'archive' AS bucket_type
FROM winner
WHERE district NOT IN ('admin_a', 'admin_b')
  AND NOT EXISTS (
    SELECT 1 FROM {{feed_loads archive}} AS entry WHERE entry.file_key IS NOT DISTINCT FROM winner.file_key
  )
