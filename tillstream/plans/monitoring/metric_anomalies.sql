WITH centred AS (
    SELECT site, job, instance, metric, labels, scraped_at, reading,
        quantile_disc(reading, 0.5) OVER (PARTITION BY site, job, instance, metric, labels) AS usual
    FROM samples WHERE metric <> 'up' AND NOT ends_with(metric, '_total')
)
SELECT *, (reading - usual) / nullif(quantile_disc(abs(reading - usual), 0.5) OVER series, 0) AS deviation
FROM centred WINDOW series AS (PARTITION BY site, job, instance, metric, labels)
QUALIFY round(abs(deviation), 6) > 6
