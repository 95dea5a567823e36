SELECT row_number() OVER (ORDER BY pending.district, file_type) AS record_no,
       nullif(district, '') AS district,
       nullif(file_name, '') AS file_name,
       file_type,
       last_modified,
       nullif(file_key, '') AS file_key,
       'review' AS bucket_type
FROM {{pending_rows review}} AS pending
