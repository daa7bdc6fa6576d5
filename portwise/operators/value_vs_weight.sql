-- Tonnes, value and movements per port over the cargo mart's rows (exact decimal sums); written
-- independently for DuckDB.
SELECT p.port_name, CAST(sum(m.weight_tonnes) AS DOUBLE) AS total_weight_tonnes,
       CAST(sum(m.cargo_value_usd) AS DOUBLE) AS total_value_usd, count(*) AS movement_count
FROM fact_cargo_movements m
JOIN dim_port p ON p.port_key = m.port_key
JOIN dim_route r ON r.route_key = m.route_key
JOIN dim_cargo_type t ON t.cargo_type_key = m.cargo_type_key
WHERE m.direction_key IN (1, 2, 3, 4) AND m.date_key BETWEEN 20220101 AND 20241231
GROUP BY p.port_name
