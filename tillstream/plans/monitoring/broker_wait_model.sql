WITH rates AS (
    SELECT site, instance, scraped_at, sum((reading - previous_reading) / step_seconds) AS x
    FROM samples WHERE job = 'kafka_brokers' AND metric = 'messages_in_total' AND reading >= previous_reading
    GROUP BY ALL
), fitted AS (
    SELECT site, instance, x, reading AS y,
        regr_slope(y, x) OVER broker AS slope, regr_intercept(y, x) OVER broker AS intercept
    FROM samples JOIN rates USING (site, instance, scraped_at)
    WHERE job = 'kafka_brokers' AND metric = 'request_wait_ms'
    WINDOW broker AS (PARTITION BY site, instance)
)
SELECT site, instance, count(*) AS points, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fitted GROUP BY ALL HAVING points >= 10 AND max(x) - min(x) > 0.001
