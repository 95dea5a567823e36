WITH tidy AS (
  SELECT * REPLACE (lower(trim(district, ' ')) AS district, lower(trim(file_type, ' ')) AS file_type),
         district AS listed_district, file_type AS listed_type
  FROM archive_listing
), winner AS (
  SELECT DISTINCT ON (district, file_type) *
  FROM {{confirmations tidy}}
  WHERE district NOT IN ('admin_a', 'admin_b')
  ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST,
           listed_district, listed_type
), overlooked AS (
  SELECT listed_district AS district, listed_type AS file_type, file_name, last_modified, file_key, file_size
  FROM winner
  EXCEPT
  SELECT * FROM {{winning_rows archive_listing}}
)
SELECT district, file_name, file_type, last_modified, file_key, 'archive' AS bucket_type
FROM overlooked
WHERE NOT EXISTS (
  SELECT 1 FROM {{feed_loads archive}} AS entry WHERE entry.file_key IS NOT DISTINCT FROM overlooked.file_key
)
