-- Mean turnaround per carrier over calls with every dimension and a calendar date, written
-- independently for DuckDB. R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH d AS (
    SELECT k.carrier_name, c.turnaround_hours
    FROM fact_port_calls c
    JOIN dim_port p ON p.port_key = c.port_key
    JOIN dim_terminal t ON t.terminal_key = c.terminal_key
    JOIN dim_vessel v ON v.vessel_key = c.vessel_key
    JOIN dim_carrier k ON k.carrier_key = c.carrier_key
    JOIN dim_ship_size_class s ON s.ship_size_class_key = c.ship_size_class_key
    JOIN dim_route r ON r.route_key = c.route_key
    WHERE c.date_key BETWEEN 20220101 AND 20241231
), g AS (
    SELECT carrier_name, count(*) AS calls, sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn
    FROM d GROUP BY carrier_name
)
SELECT carrier_name, calls,
       CASE WHEN tn > 0 THEN sign(t) * ((2 * abs(t) + tn) // (2 * tn)) / 100.0 END AS avg_turnaround_hours
FROM g
