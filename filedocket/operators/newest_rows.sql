-- The newest row of table {0} for each district and type.
SELECT DISTINCT ON (district, file_type) *
FROM {0}
ORDER BY last_modified DESC NULLS FIRST, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST
