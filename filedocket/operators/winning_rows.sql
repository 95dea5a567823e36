-- The newest confirmed data file of table {0} for each district and type.
WITH confirmed AS (SELECT * EXCLUDE (marker_at, marker_key) FROM {{confirmations {0}}})
SELECT * FROM {{newest_rows confirmed}}
