SELECT *,
       CAST(CASE WHEN newest_in_ledger_at > newest_confirmed_at THEN 0
                 ELSE CAST(newest_confirmed_at AS DATE) - CAST(newest_in_ledger_at AS DATE) END
            AS INTEGER) AS days_behind
FROM ({{feed_freshness archive}} UNION ALL {{feed_freshness import}} UNION ALL {{feed_freshness review}})
