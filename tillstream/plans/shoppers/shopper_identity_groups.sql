WITH RECURSIVE seen AS (SELECT DISTINCT login, terminal_id FROM client_calls WHERE login IS NOT NULL),
spokes AS (
    SELECT login, min(login) OVER (PARTITION BY terminal_id) AS hub FROM seen WHERE terminal_id IS NOT NULL
),
links AS (SELECT login AS here, hub AS there FROM spokes UNION SELECT hub, login FROM spokes),
reach AS (
    SELECT login, login AS reached FROM seen
    UNION SELECT login, there FROM reach JOIN links ON reached = here
)
SELECT login, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY login
