-- TEU and movements per port and cargo category over the cargo mart; written independently for DuckDB.
WITH mart AS (
SELECT p.port_name, p.country_name, r.route_name, r.trade_lane,
       CASE m.direction_key WHEN 1 THEN 'Import' WHEN 2 THEN 'Export' WHEN 3 THEN 'Transshipment' ELSE 'Coastal' END
           AS direction_name,
       t.cargo_type_name, t.cargo_category, m.date_key // 10000 AS year,
       (((m.date_key // 100) % 100) - 1) // 3 + 1 AS quarter,
       count(*) AS movement_count, CAST(sum(m.teu_count) AS BIGINT) AS total_teu,
       CAST(sum(m.weight_tonnes) AS DOUBLE) AS total_weight_tonnes, CAST(sum(m.cargo_value_usd) AS DOUBLE) AS total_value_usd,
       CAST(sum(m.is_hazardous) AS BIGINT) AS hazardous_movement_count
FROM fact_cargo_movements m
JOIN dim_port p ON p.port_key = m.port_key
JOIN dim_route r ON r.route_key = m.route_key
JOIN dim_cargo_type t ON t.cargo_type_key = m.cargo_type_key
WHERE m.direction_key IN (1, 2, 3, 4) AND m.date_key BETWEEN 20220101 AND 20241231
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
)
SELECT port_name, cargo_category, CAST(coalesce(sum(total_teu), 0) AS BIGINT) AS total_teu,
       sum(movement_count) AS movement_count
FROM mart GROUP BY port_name, cargo_category
