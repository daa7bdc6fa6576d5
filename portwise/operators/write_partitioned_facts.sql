-- Rows per fact and year, as the partitioned layout holds them; written independently for DuckDB.
SELECT 'fact_port_calls' AS table_name, year, count(*) AS row_count FROM fact_port_calls GROUP BY year
UNION ALL
SELECT 'fact_cargo_movements', CAST(date_key // 10000 AS INTEGER), count(*) FROM fact_cargo_movements
GROUP BY date_key // 10000
