WITH spans AS (
    SELECT *, coalesce(resolved_at, horizon) AS until
    FROM alerts JOIN (SELECT site, max(scraped_at) AS horizon FROM metric_samples GROUP BY site) USING (site)
), starts AS (
    SELECT DISTINCT site, fired_at AS started_at FROM spans a
    WHERE NOT EXISTS (FROM spans b WHERE b.site = a.site AND b.fired_at < a.fired_at AND b.until >= a.fired_at)
), episodes AS (
    SELECT a.site, started_at, max(until) AS ended_at, count(resolved_at) = count(*) AS is_over,
        list_sort(list_distinct(list(instance))) AS instances
    FROM spans a ASOF JOIN starts s ON s.site = a.site AND fired_at >= started_at GROUP BY ALL
), reminders AS (
    SELECT site, unnest(list_distinct([started_at] || range(started_at, ended_at, INTERVAL 30 MINUTE))) AS sent_at
    FROM episodes
)
SELECT site, 'KafkaBrokerDown' AS alertname, 'firing' AS status, sent_at,
    list_sort(list_distinct(list(instance))) AS instances
FROM reminders JOIN alerts USING (site)
WHERE fired_at <= sent_at AND sent_at < coalesce(resolved_at, 'infinity') GROUP BY site, sent_at
UNION ALL
SELECT site, 'KafkaBrokerDown', 'resolved', ended_at, instances FROM episodes WHERE is_over
