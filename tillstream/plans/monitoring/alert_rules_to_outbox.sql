WITH rules (alertname, metric, of_brokers, hold, severity, summary, description) AS (
    VALUES
        ('KafkaBrokerDown', 'up', true, 60, 'critical', 'A broker has stopped answering',
            'Its scrapes have failed for the whole hold time. Check the listed hosts.'),
        ('TargetDown', 'up', false, 60, 'warning', 'A supporting service has stopped answering',
            'A target other than a broker fails its scrapes, so indexing may stall.'),
        ('BrokerSlow', 'request_wait_ms', true, 120, 'warning', 'A broker answers slowly',
            'Requests keep waiting too long. Look for overload or a failing disk.')
), met AS (
    SELECT *, max(scraped_at) FILTER (if(metric = 'up', previous_reading = 0, previous_reading > 20) IS NOT TRUE)
        OVER (PARTITION BY alertname, site, job, instance, labels ORDER BY scraped_at) AS active_at
    FROM samples JOIN rules USING (metric)
    WHERE of_brokers = (job = 'kafka_brokers') AND if(metric = 'up', reading = 0, reading > 20)
), spans AS (
    SELECT site, alertname, instance,
        min(scraped_at) FILTER (scraped_at >= active_at + to_seconds(hold)) AS fired_at,
        last(next_at ORDER BY scraped_at) AS resolved_at, coalesce(resolved_at, horizon) AS until
    FROM met JOIN (SELECT site, max(scraped_at) AS horizon FROM metric_samples GROUP BY site) USING (site)
    GROUP BY site, alertname, job, instance, labels, active_at, horizon HAVING fired_at IS NOT NULL
), starts AS (
    SELECT DISTINCT site, alertname, fired_at AS started_at FROM spans a
    WHERE NOT EXISTS (
        FROM spans b
        WHERE b.site = a.site AND b.alertname = a.alertname AND b.fired_at < a.fired_at AND b.until >= a.fired_at
    )
), episodes AS (
    SELECT a.site, a.alertname, started_at, max(until) AS ended_at, count(resolved_at) = count(*) AS is_over,
        list_sort(list_distinct(list(instance))) AS instances
    FROM spans a ASOF JOIN starts s ON s.site = a.site AND s.alertname = a.alertname AND fired_at >= started_at
    GROUP BY ALL
), reminders AS (
    SELECT site, alertname,
        unnest(list_distinct([started_at] || range(started_at, ended_at, INTERVAL 30 MINUTE))) AS sent_at
    FROM episodes
), messages AS (
    SELECT site, alertname, 'firing' AS status, sent_at, list_sort(list_distinct(list(instance))) AS instances
    FROM reminders JOIN spans USING (site, alertname)
    WHERE fired_at <= sent_at AND sent_at < coalesce(resolved_at, 'infinity') GROUP BY site, alertname, sent_at
    UNION ALL
    SELECT site, alertname, 'resolved', ended_at, instances FROM episodes WHERE is_over
)
SELECT messages.*, severity, summary, description FROM messages JOIN rules USING (alertname)
