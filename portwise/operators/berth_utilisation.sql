-- Berth hours taken per terminal and day: every call against every day that it overlaps.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, d AS day_start, d + INTERVAL 1 DAY AS day_end
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
), taken AS (
    SELECT c.terminal_key, d.day,
           CAST(sum(date_diff('microsecond', greatest(c.berth_datetime, d.day_start),
                              least(c.departure_datetime, d.day_end))) AS HUGEINT) AS micros
    FROM fact_port_calls c JOIN days d ON c.berth_datetime < d.day_end AND c.departure_datetime > d.day_start
    WHERE c.departure_datetime > c.berth_datetime GROUP BY ALL
)
SELECT t.terminal_key, d.day, t.berths * 24 AS available_hours,
       CAST((coalesce(micros, 0) * 200 + 3600000000) // 7200000000 AS DECIMAL(18, 2)) / 100 AS occupied_hours,
       CASE WHEN t.berths > 0 THEN
           CAST((coalesce(micros, 0) * 2000 + t.berths * 86400000000) // (t.berths * 172800000000) AS DECIMAL(18, 1)) / 10
       END AS utilisation_pct
FROM dim_terminal t CROSS JOIN days d LEFT JOIN taken k ON k.terminal_key = t.terminal_key AND k.day = d.day
