-- The listings of all feeds.
SELECT 'archive' AS feed, * FROM archive_listing
UNION ALL
SELECT 'import', * FROM import_listing
UNION ALL
SELECT 'review', * FROM review_listing
