WITH listed AS (SELECT feed, file_key FROM {{all_listings}}),
recorded AS (SELECT feed, file_key FROM {{all_loads}})
SELECT unloaded.feed, unloaded.file_key, min(stray.file_key) AS ledger_key
FROM (FROM listed EXCEPT FROM recorded) AS unloaded
JOIN (FROM recorded EXCEPT FROM listed) AS stray
  ON stray.feed = unloaded.feed AND lower(trim(stray.file_key, ' ')) = lower(trim(unloaded.file_key, ' '))
GROUP BY ALL
