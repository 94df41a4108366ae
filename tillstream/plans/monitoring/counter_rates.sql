SELECT site, job, instance, metric, labels, to_timestamp(floor(epoch(scraped_at) / 300) * 300) AS window_start,
    sum(if(reading < previous_reading, reading, reading - previous_reading)) AS increase,
    count(*) FILTER (reading < previous_reading) AS resets, increase / sum(step_seconds) AS per_second
FROM samples WHERE ends_with(metric, '_total') AND previous_at IS NOT NULL
GROUP BY site, job, instance, metric, labels, window_start
