SELECT district,
       count(*) FILTER (file_type = 'legacy_transcript') / count(*) AS marker_share,
       count(*) FILTER (hour(last_modified) < 6) / count(*) AS night_share,
       1 - count(DISTINCT (file_type, last_modified)) / count(*) AS twin_share
FROM (SELECT DISTINCT * FROM archive_listing WHERE district IS NOT NULL AND last_modified IS NOT NULL)
GROUP BY district
HAVING count(*) >= 10
