SELECT coalesce(pending.district, changed.district) AS district,
       coalesce(pending.file_type, changed.file_type) AS file_type,
       pending.file_key AS pending_key,
       pending.last_modified AS pending_at,
       changed.file_key AS changed_key,
       changed.last_modified AS changed_at,
       CASE WHEN changed.file_type IS NULL THEN 'pending_only'
            WHEN pending.file_type IS NULL THEN 'changed_only'
            WHEN pending_key IS NOT DISTINCT FROM changed_key AND pending_at = changed_at THEN 'same'
            ELSE 'different' END AS verdict
FROM {{pending_rows archive}} AS pending
FULL JOIN {{changed_files}} AS changed
  ON changed.district = pending.district AND changed.file_type = pending.file_type
