"""DuckDB reference queries for the reports that can be expressed in SQL."""

BEST_MATCHING_DOCUMENTS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS length
    FROM counts
    WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        items.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (25 + 75 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM counts AS items JOIN postings USING (term), corpus
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
