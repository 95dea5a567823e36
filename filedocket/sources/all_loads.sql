-- The ledgers of all feeds.
SELECT 'archive' AS feed, * FROM {{feed_loads archive}}
UNION ALL
SELECT 'import', * FROM {{feed_loads import}}
UNION ALL
SELECT 'review', * FROM {{feed_loads review}}
