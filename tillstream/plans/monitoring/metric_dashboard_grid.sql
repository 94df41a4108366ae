SELECT site, job, metric, grid_at, count(*) AS series_count, sum(reading) AS total, max(reading) AS highest
FROM (SELECT *, to_timestamp((floor(epoch(scraped_at) / 60) + unnest(range(6))) * 60) AS grid_at FROM samples)
WHERE scraped_at <= grid_at AND grid_at < least(next_at, scraped_at + INTERVAL 5 MINUTE)
GROUP BY ALL
