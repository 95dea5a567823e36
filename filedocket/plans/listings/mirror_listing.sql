SELECT *,
       EXISTS (SELECT 1 FROM {{feed_loads import}} AS entry
               WHERE entry.file_key IS NOT DISTINCT FROM listed.file_key) AS loaded
FROM import_listing AS listed
