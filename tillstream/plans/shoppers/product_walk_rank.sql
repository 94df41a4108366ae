WITH RECURSIVE edges AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT lag(product_id) OVER (PARTITION BY login, day ORDER BY called_at, call_id) AS source, product_id AS target
        FROM purchases WHERE login IS NOT NULL
    )
    WHERE source <> target GROUP BY source, target
),
nodes AS (SELECT source AS node FROM edges UNION SELECT target FROM edges),
scores AS (
    SELECT 0 AS step, node, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT step + 1, node,
        0.85 * coalesce(inflow, 0)
            + (0.15 + 0.85 * sum(if(node IN (SELECT source FROM edges), 0, score)) OVER ()) / count(*) OVER ()
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN edges ON node = source GROUP BY target
    ) ON node = target
    WHERE step < 20
)
SELECT node AS product_id, score FROM scores WHERE step = 20
