SELECT CAST(3 - grouping(feed) - grouping(upload_month) - grouping(file_type) AS INTEGER) AS depth,
       feed,
       upload_month,
       file_type,
       count(*) AS files,
       CAST(coalesce(sum(file_size), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT district) AS districts
FROM (SELECT DISTINCT *, CAST(date_trunc('month', last_modified) AS DATE) AS upload_month FROM {{all_listings}})
GROUP BY ROLLUP (feed, upload_month, file_type)
