-- One row per visit during which the log's clock passed seven days after the gate-in.
WITH log AS (
    SELECT event_id, container_number, terminal_key, created_at, event_type <> 'gate-in' AS departs
    FROM {container_event_log} WHERE event_type IN ('gate-in', 'load', 'gate-out')
),
turns AS (
    SELECT *, lag(departs, 1, true) OVER (PARTITION BY container_number ORDER BY event_id) AS was_away FROM log
),
ends AS (  -- the rows at which a container comes or leaves, in turn
    SELECT *, lead(event_id) OVER (PARTITION BY container_number ORDER BY event_id) AS left_id
    FROM turns WHERE departs <> was_away
),
clock AS (SELECT seq, max(received_at) OVER (ORDER BY seq) AS latest FROM yard_commands)
SELECT event_id, container_number, terminal_key, created_at AS gate_in_at, created_at + INTERVAL 168 HOUR AS due_at
FROM ends
WHERE NOT departs AND created_at + INTERVAL 168 HOUR < coalesce(
    (SELECT max(latest) FROM clock WHERE seq = ends.left_id), (SELECT max(received_at) FROM yard_commands)
)
