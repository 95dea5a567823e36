WITH RECURSIVE names AS (
  SELECT DISTINCT district, regexp_replace(district, '([^0-9])[0-9]+$', '\1') AS base
  FROM archive_listing
  WHERE district IS NOT NULL
), files AS (
  SELECT * FROM archive_listing
  WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND file_size > 0
), links (district, other) AS (
  SELECT one.district, another.district FROM names AS one JOIN names AS another USING (base)
  UNION
  SELECT one.district, another.district
  FROM files AS one
  JOIN files AS another USING (file_type, file_name, last_modified, file_size)
), reachable (district, other) AS (
  SELECT * FROM links
  UNION
  SELECT reachable.district, links.other FROM reachable JOIN links ON links.district = reachable.other
)
SELECT district, min(other) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY district
