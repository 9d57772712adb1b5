WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_address, to_address]) AS a, unnest([to_address, from_address]) AS b
    FROM transfers WHERE asset = 'ETH' AND from_address IS NOT NULL AND to_address IS NOT NULL
),
labels(address, component) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(passed.component)
    FROM labels passed JOIN links ON a = passed.address
    JOIN recurring.labels held ON held.address = b
    WHERE passed.component < held.component GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
