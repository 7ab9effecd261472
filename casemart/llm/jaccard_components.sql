WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                          lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 5, 0)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other_id
        FROM shingles a
        JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        JOIN sizes of_a ON of_a.doc_id = a.doc_id
        JOIN sizes of_b ON of_b.doc_id = b.doc_id
        GROUP BY a.doc_id, b.doc_id, of_a.n, of_b.n
        HAVING 100 * count(*) >= 75 * (of_a.n + of_b.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other_id FROM sizes
        UNION
        SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
    )
SELECT doc_id, n AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
