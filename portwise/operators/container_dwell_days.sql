-- Visits from the first gate-in after a departure to the next departure.
WITH ends AS (
    SELECT *, event_type IN ('load', 'gate-out') AS departs FROM {container_event_log}
    WHERE event_type IN ('gate-in', 'load', 'gate-out')
), turns AS (
    SELECT *, lag(departs) OVER (PARTITION BY container_number ORDER BY event_id) AS after_departure FROM ends
), bounds AS (
    SELECT *, lead(departs) OVER w AS next_departs, lead(event_timestamp) OVER w AS left_at, lead(terminal_key) OVER w AS left_from
    FROM turns WHERE departs OR after_departure IS NULL OR after_departure
    WINDOW w AS (PARTITION BY container_number ORDER BY event_id)
), visits AS (
    SELECT left_from, left_at AT TIME ZONE 'UTC' AS left_at, date_diff('microsecond', event_timestamp, left_at) AS micros
    FROM bounds WHERE NOT departs AND next_departs
)
SELECT left_from AS terminal_key, year(left_at) AS year, month(left_at) AS month, count(*) AS visits,
       CAST((sum(micros) * 200 + count(*) * 86400000000) // (count(*) * 172800000000) AS DECIMAL(18, 2)) / 100 AS avg_dwell_days,
       CAST((max(micros)::HUGEINT * 200 + 86400000000) // 172800000000 AS DECIMAL(18, 2)) / 100 AS max_dwell_days
FROM visits WHERE micros >= 0 GROUP BY ALL
