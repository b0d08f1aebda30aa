WITH
sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
),
-- The words per unit of weight if exactly the sources that fill up earlier are full. The greatest is the true one.
levels AS (
    SELECT
        (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
