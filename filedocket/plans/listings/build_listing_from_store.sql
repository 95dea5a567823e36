WITH last_write AS (
  SELECT DISTINCT ON (file_key) *, string_split(file_key, '/') AS segments
  FROM archive_listing
  WHERE file_key IS NOT NULL
  ORDER BY last_modified DESC NULLS LAST, file_size DESC NULLS LAST, district NULLS LAST, file_type NULLS LAST,
           file_name NULLS LAST
)
SELECT coalesce(district, CASE WHEN len(segments) > 1 THEN segments[1] END) AS district,
       file_type,
       coalesce(file_name, segments[-1]) AS file_name,
       last_modified,
       file_key,
       file_size
FROM last_write
