WITH opening AS (
  SELECT feed, file_key, CAST(min(last_modified) AS DATE) AS opened_on
  FROM {{all_listings}}
  WHERE file_type IN ('student', 'course_grade') AND file_key IS NOT NULL AND last_modified IS NOT NULL
  GROUP BY ALL
), closing AS (
  SELECT feed, file_key, greatest(CAST(min(loaded_at) AS DATE), min(opened_on)) AS closed_on
  FROM opening
  JOIN {{all_loads}} USING (feed, file_key)
  WHERE loaded_at IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT feed, coalesce(opened_on, closed_on) AS backlog_date,
         count(opened_on) AS opened, count(closed_on) AS closed
  FROM (FROM opening UNION ALL BY NAME FROM closing)
  GROUP BY ALL
)
SELECT *, CAST(sum(opened - closed) OVER (PARTITION BY feed ORDER BY backlog_date) AS BIGINT) AS open_files
FROM days
