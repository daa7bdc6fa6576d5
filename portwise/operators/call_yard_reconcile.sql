-- Cargo records and handled containers of each call, counted one by one.
WITH yard AS (
    SELECT port_call_id, count(DISTINCT container_number) FILTER (WHERE event_type = 'discharge') AS discharged,
           count(DISTINCT container_number) FILTER (WHERE event_type = 'load') AS loaded
    FROM {container_event_log} GROUP BY ALL
), cargo AS (
    SELECT port_call_id, count(*) AS batches, sum(teu_count) AS teu FROM fact_cargo_movements GROUP BY ALL
), joined AS (
    SELECT c.port_call_id, c.arrival_datetime, coalesce(discharged, 0) AS discharged_containers,
           coalesce(loaded, 0) AS loaded_containers, coalesce(batches, 0) AS cargo_batches,
           CAST(coalesce(teu, 0) AS BIGINT) AS total_teu
    FROM fact_port_calls c LEFT JOIN yard y ON y.port_call_id = c.port_call_id
    LEFT JOIN cargo m ON m.port_call_id = c.port_call_id
)
SELECT * EXCLUDE (arrival_datetime),
       CASE WHEN discharged_containers + loaded_containers > 0 AND cargo_batches = 0 THEN 'no_cargo'
            WHEN total_teu > 0 AND discharged_containers + loaded_containers = 0
                 AND arrival_datetime AT TIME ZONE 'UTC' >= (SELECT min(received_at) FROM yard_commands)
            THEN 'no_yard_events' END AS finding
FROM joined
