SELECT * FROM {{snapshot_diff}}
