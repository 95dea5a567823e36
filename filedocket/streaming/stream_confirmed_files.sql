SELECT DISTINCT * EXCLUDE (marker_at, marker_key)
FROM {{confirmations import_listing}}
WHERE district NOT IN ('admin_a', 'admin_b')
