-- Groups of documents linked by a Jaccard similarity of 0.75 or more, from all shared shingles.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), windows AS (
    SELECT
        doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        concat_ws(
            ' ', unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]),
            unnest(words[5:])
        ) AS shingle
    FROM split
), shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS n_shingles
    FROM windows WHERE place <= greatest(n_words - 4, 1)
    GROUP BY doc_id, shingle
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT
    doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM shingles) USING (doc_id)
GROUP BY doc_id
