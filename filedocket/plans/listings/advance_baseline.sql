WITH fresh AS (FROM archive_listing EXCEPT FROM archive_baseline),
kept AS (
  (FROM archive_listing INTERSECT FROM archive_baseline)
  UNION
  (FROM archive_baseline ANTI JOIN archive_listing USING (file_key))
)
SELECT *, 'kept' AS outcome FROM kept
UNION ALL
SELECT *, 'updated' FROM fresh SEMI JOIN archive_baseline USING (file_key)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN archive_baseline USING (file_key)
