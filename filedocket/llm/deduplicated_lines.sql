WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
),
contents AS (
    SELECT doc_id, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
),
windows AS (
    SELECT doc_id,
           place AS first_place,
           lead(place, 2) OVER in_text AS last_place,
           [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS passage
    FROM contents
    WHERE content <> ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT * FROM windows
    WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_place) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first_place, last_place)) AS place, true AS removed FROM repeats)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE removed IS NULL),
                CASE WHEN count(removed) > 0 THEN '' END) AS text,
       count(*) AS n_lines,
       count(removed) AS n_removed
FROM lines LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
