-- The newest upload, confirmed upload and loaded upload of each district and type in feed {0}.
WITH confirmed AS (
  SELECT district, file_type, max(last_modified) AS newest_confirmed_at
  FROM {{confirmations {0}_listing}}
  GROUP BY ALL
)
SELECT '{0}' AS feed,
       district,
       file_type,
       max(last_modified) AS newest_at,
       newest_confirmed_at,
       max(last_modified) FILTER (file_key IN (SELECT file_key FROM {{feed_loads {0}}})) AS newest_in_ledger_at
FROM {0}_listing
LEFT JOIN confirmed USING (district, file_type)
WHERE file_type IN ('student', 'course_grade')
  AND district NOT IN ('admin_a', 'admin_b')
  AND last_modified IS NOT NULL
GROUP BY district, file_type, newest_confirmed_at
