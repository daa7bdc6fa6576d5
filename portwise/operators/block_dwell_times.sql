-- Stays per container and block: each accepted move with the next move, load or gate-out after it.
WITH turns AS (
    SELECT e.event_id, e.container_number, e.event_timestamp, m.terminal_key, m.to_block
    FROM {container_event_log} e LEFT JOIN {move_containers} m ON m.seq = e.event_id
    WHERE m.seq IS NOT NULL OR e.event_type IN ('load', 'gate-out')
), stays AS (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY container_number ORDER BY event_id) AS ended FROM turns
), timed AS (
    SELECT *, CASE WHEN ended IS NOT NULL THEN greatest(date_diff('microsecond', event_timestamp, ended), 0) END AS micros
    FROM stays WHERE to_block IS NOT NULL
)
SELECT container_number, terminal_key, to_block AS block_code, count(*) AS moves_in,
       CAST((sum(micros) * 200 + 3600000000) // 7200000000 AS DECIMAL(18, 2)) / 100 AS dwell_hours,
       count(*) > count(ended) AS still_there
FROM timed GROUP BY ALL
