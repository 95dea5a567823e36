WITH unloaded AS {{exclude_loaded_keys}}
SELECT * FROM {{listed_in_order unloaded}}
