SELECT site, job, instance, labels, hour_start, count(*) AS samples, count(*) FILTER (reading = 0) AS down_samples,
    count(*) FILTER (reading <> 0) / count(*) AS availability,
    count(*) FILTER ((reading = 0) <> (previous_reading = 0)) AS flips
FROM samples WHERE metric = 'up' GROUP BY ALL
