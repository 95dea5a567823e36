SELECT batch_name, CAST(list_pos % 10 AS INTEGER) AS slot, * EXCLUDE (dataset, list_pos, batch_name)
FROM {{listed_in_order import_listing}}
