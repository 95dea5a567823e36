WITH split AS (
  SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1) AS raw
  FROM listing_export
), unquoted AS (
  SELECT *,
         [nullif(CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
          FOR part IN raw] AS fields
  FROM split
), judged AS (
  SELECT *,
         try_cast(fields[4] AS TIMESTAMP) AS parsed_time,
         try_cast(fields[6] AS BIGINT) AS parsed_size,
         CASE WHEN line_text = '' THEN 'blank'
              WHEN line_text = 'DISTRICT,FILE_TYPE,FILE_NAME,LAST_MODIFIED,KEY,SIZE' THEN 'header'
              WHEN len(raw) <> 6 OR array_to_string(raw, ',') <> line_text THEN 'bad_record'
              WHEN fields[4] IS NOT NULL AND NOT coalesce(
                     regexp_full_match(fields[4], '.{19}(\.[0-9]{1,6})?')
                     AND year(parsed_time) >= 1
                     AND strftime(parsed_time, '%Y-%m-%d %H:%M:%S') = fields[4][:19], false) THEN 'bad_time'
              WHEN fields[6] IS NOT NULL
                   AND (parsed_size IS NULL OR NOT regexp_full_match(fields[6], '[0-9]+')) THEN 'bad_size'
              ELSE 'ok' END AS status
  FROM unquoted
)
SELECT line_id, status, fields[1] AS district, fields[2] AS file_type, fields[3] AS file_name,
       parsed_time AS last_modified, fields[5] AS file_key, parsed_size AS file_size
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
