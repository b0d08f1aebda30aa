WITH
texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
),
words AS (
    SELECT is_item, id, [
        word
        FOR word IN [
            trim(lower(piece), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~¡¿«»‘’‚“”„–—…')
            FOR piece IN regexp_extract_all(text, '[^\x20\x09-\x0D]+')
        ]
        IF word <> ''
    ] AS w
    FROM texts
),
widths AS (SELECT DISTINCT least(len(w), 5) AS width FROM words WHERE is_item AND len(w) > 0),
shingles AS (
    SELECT DISTINCT
        is_item, id, unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS shingle
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 5)
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
