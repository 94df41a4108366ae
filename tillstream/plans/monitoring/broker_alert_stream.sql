WITH RECURSIVE raised AS (
    SELECT site, instance, labels, fired_at AS event_at, 'firing' AS status, active_at FROM alerts
    UNION ALL
    SELECT site, instance, labels, min(scraped_at), 'repeat', active_at
    FROM raised JOIN down_checks USING (site, instance, labels, active_at)
    WHERE scraped_at >= event_at + INTERVAL 30 MINUTE GROUP BY site, instance, labels, active_at
)
FROM raised
UNION ALL
SELECT site, instance, labels, resolved_at, 'resolved', active_at FROM alerts WHERE resolved_at IS NOT NULL
