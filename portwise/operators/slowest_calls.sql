-- The twenty calls with the longest turnaround among fully labelled calls; written independently for DuckDB.
WITH d AS (
    SELECT c.port_call_id, p.port_name, t.terminal_name, v.vessel_name, k.carrier_name, c.arrival_datetime,
           c.turnaround_hours
    FROM fact_port_calls c
    JOIN dim_port p ON p.port_key = c.port_key
    JOIN dim_terminal t ON t.terminal_key = c.terminal_key
    JOIN dim_vessel v ON v.vessel_key = c.vessel_key
    JOIN dim_carrier k ON k.carrier_key = c.carrier_key
    JOIN dim_ship_size_class s ON s.ship_size_class_key = c.ship_size_class_key
    JOIN dim_route r ON r.route_key = c.route_key
    WHERE c.date_key BETWEEN 20220101 AND 20241231 AND c.turnaround_hours IS NOT NULL
)
SELECT *, CAST(row_number() OVER (ORDER BY turnaround_hours DESC, port_call_id) AS INTEGER) AS rank_by_turnaround
FROM d ORDER BY turnaround_hours DESC, port_call_id LIMIT 20
