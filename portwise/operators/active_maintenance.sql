-- Reservations active at 2024-07-01 00:00 UTC, both ends inclusive, written independently for DuckDB.
WITH ok AS (
    SELECT * FROM maintenance_requests
    WHERE length(block_code) BETWEEN 1 AND 10 AND terminal_key > 0
      AND terminal_key IN (SELECT terminal_key FROM dim_terminal) AND end_time > start_time
      AND length(reason) BETWEEN 1 AND 255 AND operator IS NOT NULL AND length(operator) BETWEEN 1 AND 100
), reservations AS (
    SELECT row_number() OVER (ORDER BY request_seq) AS maintenance_id, request_seq, block_code, terminal_key,
           start_time, end_time, reason, operator, true AS is_active, received_at AS created_at
    FROM ok
)
SELECT maintenance_id, block_code, terminal_key, start_time, end_time, reason, operator, is_active, created_at
FROM reservations
WHERE is_active AND start_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00' <= end_time
