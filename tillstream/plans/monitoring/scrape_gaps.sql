SELECT site, job, instance, labels, previous_at AS gap_start, scraped_at AS gap_end,
    round(step_seconds / 15)::BIGINT - 1 AS missed
FROM samples WHERE metric = 'up' AND missed >= 1
