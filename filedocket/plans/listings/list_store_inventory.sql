SELECT DISTINCT ON (file_key)
       segments[1] AS district, segments[2] AS file_type, segments[-1] AS file_name, last_modified, file_key, file_size
FROM (SELECT *, string_split(file_key, '/') AS segments FROM store_inventory)
WHERE len(segments) >= 3 AND '' NOT IN (segments[1], segments[2], segments[-1])
ORDER BY last_modified DESC NULLS LAST, file_size DESC NULLS LAST
