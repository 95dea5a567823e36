WITH earlier AS {{winning_rows archive_baseline}},
later AS {{winning_rows archive_listing}}
SELECT *, 'inserted' AS outcome FROM later ANTI JOIN earlier USING (district, file_type)
UNION ALL
SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (district, file_type)
UNION ALL
SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (district, file_type)
