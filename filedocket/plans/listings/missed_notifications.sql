WITH replayed AS {{apply_store_events}},
listed AS (
  SELECT * FROM archive_listing
  WHERE file_key IS NOT NULL
  QUALIFY last_modified IS NOT DISTINCT FROM max(last_modified) OVER (PARTITION BY file_key)
)
SELECT file_key,
       CASE WHEN count(replayed.file_key) = 0 THEN 'missed_put'
            WHEN count(listed.file_key) = 0 THEN 'missed_delete'
            ELSE 'other_version' END AS finding,
       max(listed.last_modified) AS listed_at,
       max(replayed.last_modified) AS replayed_at
FROM listed
FULL JOIN replayed USING (file_key)
GROUP BY file_key
HAVING finding <> 'other_version' OR NOT bool_or(
  listed.district IS NOT DISTINCT FROM replayed.district
  AND listed.file_type IS NOT DISTINCT FROM replayed.file_type
  AND listed.file_name IS NOT DISTINCT FROM replayed.file_name
  AND listed.last_modified IS NOT DISTINCT FROM replayed.last_modified
  AND (listed.file_size IS NOT DISTINCT FROM replayed.file_size OR (replayed.file_size IS NULL AND origin = 'event'))
)
