WITH differing AS (
  SELECT file_key, true AS gained FROM (FROM archive_listing EXCEPT FROM archive_baseline)
  UNION ALL
  SELECT file_key, false FROM (FROM archive_baseline EXCEPT FROM archive_listing)
)
SELECT file_key,
       CASE WHEN file_key NOT IN (SELECT file_key FROM archive_baseline WHERE file_key IS NOT NULL) THEN 'added'
            WHEN file_key NOT IN (SELECT file_key FROM archive_listing WHERE file_key IS NOT NULL) THEN 'deleted'
            ELSE 'modified' END AS change_kind,
       count(*) FILTER (gained) AS rows_gained,
       count(*) FILTER (NOT gained) AS rows_lost
FROM differing
WHERE file_key IS NOT NULL
GROUP BY file_key
