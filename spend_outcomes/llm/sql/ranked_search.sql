-- The ten documents with the highest whole-number BM25 score for each benchmark item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), corpus AS (
    SELECT count(DISTINCT id) AS n_docs, count(*) AS n_terms FROM terms WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS n
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * n_docs) // n_terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN impacts USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
