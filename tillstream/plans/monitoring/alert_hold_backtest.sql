WITH outages AS (
    SELECT site, hold_seconds,
        min(scraped_at) FILTER (scraped_at >= active_at + to_seconds(hold_seconds)) AS fired_at,
        (epoch_us(max(scraped_at)) - epoch_us(active_at)) / 1e6 AS down_seconds,
        last(next_at ORDER BY scraped_at) AS resolved_at
    FROM (SELECT *, unnest([0, 30, 60, 120, 300])::DOUBLE AS hold_seconds FROM down_checks)
    GROUP BY site, instance, labels, active_at, hold_seconds
)
SELECT site, hold_seconds, count(*) AS outages, count(fired_at) AS alerts,
    count(*) FILTER (resolved_at <= fired_at + INTERVAL 60 SECOND) AS brief_alerts,
    max(down_seconds) FILTER (fired_at IS NULL) AS longest_missed_seconds
FROM outages GROUP BY ALL
