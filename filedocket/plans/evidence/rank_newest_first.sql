SELECT *,
       row_number() OVER (
         PARTITION BY district, file_type
         ORDER BY last_modified DESC NULLS FIRST, file_size DESC NULLS FIRST,
                  file_key NULLS LAST, file_name NULLS LAST
       ) AS pos,
       CASE WHEN last_modified IS NOT NULL
            THEN max(last_modified) OVER (PARTITION BY district, file_type) END AS final_max,
       coalesce(last_modified = final_max, false) AS is_latest
FROM (SELECT DISTINCT * FROM archive_listing WHERE file_type IN ('student', 'course_grade'))
