-- Mean stored delay flag per carrier to 4 places, written independently for DuckDB.
WITH d AS (
    SELECT k.carrier_name, c.is_delayed
    FROM fact_port_calls c
    JOIN dim_port p ON p.port_key = c.port_key
    JOIN dim_terminal t ON t.terminal_key = c.terminal_key
    JOIN dim_vessel v ON v.vessel_key = c.vessel_key
    JOIN dim_carrier k ON k.carrier_key = c.carrier_key
    JOIN dim_ship_size_class s ON s.ship_size_class_key = c.ship_size_class_key
    JOIN dim_route r ON r.route_key = c.route_key
    WHERE c.date_key BETWEEN 20220101 AND 20241231
), g AS (
    SELECT carrier_name, count(*) AS calls, sum(is_delayed) AS flags, count(is_delayed) AS n FROM d GROUP BY carrier_name
)
SELECT carrier_name, calls,
       CASE WHEN n > 0 THEN sign(flags) * ((2 * 10000 * abs(flags) + n) // (2 * n)) / 10000.0 END AS avg_delay_flag
FROM g
