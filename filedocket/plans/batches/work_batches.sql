WITH pending AS {{pending_rows archive}},
placed AS (
  SELECT *,
         max(CASE WHEN microsecond(last_modified) % 1000 > 0 THEN 26
                  WHEN microsecond(last_modified) % 1000000 > 0 THEN 23
                  ELSE 19 END) OVER (PARTITION BY batch_name) AS time_width
  FROM {{listed_in_order pending}}
), table_rows AS (
  SELECT batch_name, list_pos,
         [district, file_name, file_type, left(strftime(last_modified, '%Y-%m-%d %H:%M:%S.%f'), time_width),
          file_key, 'archive'] AS cells
  FROM placed
  UNION ALL
  SELECT DISTINCT batch_name, -1, ['DISTRICT', 'FILE_NAME', 'FILE_TYPE', 'LAST_MODIFIED', 'KEY', 'bucket_type']
  FROM placed
), cells AS (
  SELECT batch_name, list_pos, generate_subscripts(cells, 1) AS place,
         replace(replace(replace(unnest(cells), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') AS escaped
  FROM table_rows
), padded AS (
  SELECT *, coalesce(escaped, 'None') AS cell,
         repeat(' ', max(length(cell)) OVER (PARTITION BY batch_name, place) - length(cell)) || cell AS aligned
  FROM cells
), lines AS (
  SELECT batch_name, list_pos, string_agg(aligned, ' ' ORDER BY place) AS line
  FROM padded
  GROUP BY ALL
)
SELECT batch_name,
       row_number() OVER (ORDER BY batch_name NOT LIKE 'students%', max(list_pos)) - 1 AS message_no,
       CAST(count(*) - 1 AS INTEGER) AS file_count,
       string_agg(line, chr(10) ORDER BY list_pos) AS payload,
       CAST(json_object(batch_name, payload) AS VARCHAR) AS message
FROM lines
GROUP BY batch_name
