SELECT site, job, instance, metric, labels, hour_start, count(*) AS samples,
    min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
    arg_max(reading, scraped_at) AS last_reading,
    list(reading ORDER BY reading)[(95 * count(*) + 99) // 100] AS p95_reading
FROM samples GROUP BY ALL
