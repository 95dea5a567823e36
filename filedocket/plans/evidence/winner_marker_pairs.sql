SELECT DISTINCT winner.*, marker.last_modified AS legacy_date
FROM {{winning_rows archive_listing}} AS winner
JOIN archive_listing AS marker
  ON marker.district = winner.district AND marker.last_modified > winner.last_modified
WHERE marker.file_type = 'legacy_transcript'
  AND date_diff('month', winner.last_modified, marker.last_modified) <= 6
