WITH states AS (
    SELECT grid.site, moment, count(*) AS brokers, count(*) = count(*) FILTER (reading = 0) AS all_down
    FROM (
        FROM (SELECT DISTINCT site, scraped_at AS moment FROM broker_checks)
        JOIN (SELECT DISTINCT site, instance, labels FROM broker_checks) USING (site)
    ) grid
    ASOF LEFT JOIN broker_checks c
        ON c.site = grid.site AND c.instance = grid.instance AND c.labels = grid.labels AND moment >= scraped_at
    GROUP BY ALL
), turns AS (
    SELECT *, max(moment) OVER (PARTITION BY site) AS last_at FROM states
    QUALIFY all_down <> lag(all_down, 1, false) OVER (PARTITION BY site ORDER BY moment)
)
SELECT site, moment AS started_at, lead(moment) OVER (PARTITION BY site ORDER BY moment) AS ended_at,
    (epoch_us(coalesce(ended_at, last_at)) - epoch_us(moment)) / 1e6 AS duration_seconds, brokers
FROM turns QUALIFY all_down AND duration_seconds >= 60
