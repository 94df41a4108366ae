SELECT site, instance, labels, 'KafkaBrokerDown' AS alertname, 'critical' AS severity,
    active_at, fired_at, last_down_at, resolved_at
FROM alerts
