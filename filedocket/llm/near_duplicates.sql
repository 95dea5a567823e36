WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
intersections AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT pair.doc_id, partner
    FROM intersections pair
    JOIN sizes one ON one.doc_id = pair.doc_id
    JOIN sizes other ON other.doc_id = partner
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id,
       n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
