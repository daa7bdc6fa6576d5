WITH reserved AS (SELECT terminal_key, block_code, start_time, end_time FROM {reserve_maintenance}),
edges AS (
    SELECT *, max(end_time) OVER (PARTITION BY terminal_key, block_code ORDER BY start_time, end_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM reserved
), numbered AS (
    SELECT *, sum(CASE WHEN start_time <= reached THEN 0 ELSE 1 END)
              OVER (PARTITION BY terminal_key, block_code ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS closure
    FROM edges
), closed AS (
    SELECT terminal_key, block_code, min(start_time) AS closed_from, max(end_time) AS closed_to, count(*) AS reservations
    FROM numbered GROUP BY terminal_key, block_code, closure
)
SELECT *, CAST((2 * 100 * (epoch_us(closed_to) - epoch_us(closed_from)) + 3600000000) // 7200000000 / 100.0
               AS DECIMAL(14, 2)) AS closed_hours
FROM closed
