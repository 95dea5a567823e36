WITH files AS (
  SELECT file_type, file_key, max(file_size) AS file_size
  FROM archive_listing
  WHERE file_type IN ('student', 'course_grade') AND file_key IS NOT NULL AND file_size > 0
  GROUP BY ALL
), loads AS (
  SELECT file_key, max(rows_loaded) AS rows_loaded FROM {{feed_loads archive}} GROUP BY ALL
), fits AS (
  SELECT file_type,
         regr_intercept(ln(rows_loaded), ln(file_size)) AS intercept,
         regr_slope(ln(rows_loaded), ln(file_size)) AS slope
  FROM files
  JOIN loads USING (file_key)
  WHERE rows_loaded > 0
  GROUP BY file_type
  HAVING count(DISTINCT file_size) >= 2
)
SELECT file_type, file_key, file_size, exp(intercept + slope * ln(file_size)) AS predicted_rows
FROM (FROM files ANTI JOIN loads USING (file_key))
LEFT JOIN fits USING (file_type)
