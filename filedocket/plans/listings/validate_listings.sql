WITH listed AS {{all_listings}},
conflicting AS (
  SELECT feed, file_key, true AS conflicts FROM (SELECT DISTINCT * FROM listed) GROUP BY ALL HAVING count(*) > 1
), numbered AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY feed, district, file_type, file_name, last_modified, file_key, file_size
         ) AS copy_no,
         trim(translate(file_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS tidy_type
  FROM listed
  LEFT JOIN conflicting USING (feed, file_key)
), counts AS (
  SELECT feed,
         count(copy_no) AS total_rows,
         count(copy_no) FILTER (district IS NULL) AS null_district,
         count(copy_no) FILTER (district = '' OR district <> trim(district, ' ')) AS padded_district,
         count(copy_no) FILTER (file_type IS NULL) AS null_type,
         count(copy_no) FILTER (
           tidy_type <> file_type AND tidy_type IN ('student', 'course_grade', 'legacy_transcript')
         ) AS misspelt_type,
         count(copy_no) FILTER (last_modified IS NULL) AS null_time,
         count(copy_no) FILTER (file_key IS NULL) AS null_key,
         count(copy_no) FILTER (coalesce(file_size, 0) <= 0) AS bad_size,
         count(copy_no) FILTER (copy_no > 1) AS repeated_row,
         count(conflicts) AS conflicting_key
  FROM (VALUES ('archive'), ('import'), ('review')) AS feeds (feed)
  LEFT JOIN numbered USING (feed)
  GROUP BY feed
)
SELECT feed, check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, total_rows)) INTO NAME check_name VALUE failed_rows)
