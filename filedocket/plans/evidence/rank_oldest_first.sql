SELECT *,
       row_number() OVER (
         PARTITION BY district
         ORDER BY last_modified NULLS LAST, file_size DESC NULLS FIRST,
                  file_key NULLS LAST, file_name NULLS LAST, file_type
       ) AS rank_row
FROM {{snapshot_diff}}
