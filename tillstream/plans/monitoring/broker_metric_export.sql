SELECT scraped_at, site, instance, 'kafka_server_' || parts.kind || '_' || parts.name AS metric,
    coalesce(parts.client, '') AS clientId, reading
FROM (
    SELECT *, regexp_extract(
        bean, 'kafka.server<type=(.+), name=(.+)>(\[(.+)\])?Value', ['kind', 'name', 'brackets', 'client']
    ) AS parts
    FROM bean_readings
)
WHERE parts.kind <> ''
