SELECT DISTINCT ON (district, file_type, file_name, last_modified, file_key, file_size)
       *, CAST(date_diff('month', last_modified, marker_at) AS INTEGER) AS month_gap
FROM {{confirmations archive_listing}}
ORDER BY marker_at, marker_key NULLS LAST
