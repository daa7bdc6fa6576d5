-- Reference keys without a parent row; written independently for DuckDB.
SELECT DISTINCT 'dim_terminal' AS table_name, CAST(terminal_key AS BIGINT) AS row_key, 'port_key' AS column_name FROM dim_terminal
WHERE port_key IS NOT NULL AND port_key NOT IN (SELECT port_key FROM dim_port WHERE port_key IS NOT NULL)
UNION
SELECT DISTINCT 'dim_vessel' AS table_name, CAST(vessel_key AS BIGINT) AS row_key, 'ship_size_class_key' AS column_name FROM dim_vessel
WHERE ship_size_class_key IS NOT NULL AND ship_size_class_key NOT IN (SELECT ship_size_class_key FROM dim_ship_size_class WHERE ship_size_class_key IS NOT NULL)
UNION
SELECT DISTINCT 'ops_yard_block' AS table_name, CAST(yard_block_id AS BIGINT) AS row_key, 'port_key' AS column_name FROM ops_yard_block
WHERE port_key IS NOT NULL AND port_key NOT IN (SELECT port_key FROM dim_port WHERE port_key IS NOT NULL)
UNION
SELECT DISTINCT 'ops_yard_block' AS table_name, CAST(yard_block_id AS BIGINT) AS row_key, 'terminal_key' AS column_name FROM ops_yard_block
WHERE terminal_key IS NOT NULL AND terminal_key NOT IN (SELECT terminal_key FROM dim_terminal WHERE terminal_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'port_key' AS column_name FROM fact_port_calls
WHERE port_key IS NOT NULL AND port_key NOT IN (SELECT port_key FROM dim_port WHERE port_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'terminal_key' AS column_name FROM fact_port_calls
WHERE terminal_key IS NOT NULL AND terminal_key NOT IN (SELECT terminal_key FROM dim_terminal WHERE terminal_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'vessel_key' AS column_name FROM fact_port_calls
WHERE vessel_key IS NOT NULL AND vessel_key NOT IN (SELECT vessel_key FROM dim_vessel WHERE vessel_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'carrier_key' AS column_name FROM fact_port_calls
WHERE carrier_key IS NOT NULL AND carrier_key NOT IN (SELECT carrier_key FROM dim_carrier WHERE carrier_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'ship_size_class_key' AS column_name FROM fact_port_calls
WHERE ship_size_class_key IS NOT NULL AND ship_size_class_key NOT IN (SELECT ship_size_class_key FROM dim_ship_size_class WHERE ship_size_class_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_port_calls' AS table_name, CAST(port_call_id AS BIGINT) AS row_key, 'route_key' AS column_name FROM fact_port_calls
WHERE route_key IS NOT NULL AND route_key NOT IN (SELECT route_key FROM dim_route WHERE route_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'port_call_id' AS column_name FROM fact_cargo_movements
WHERE port_call_id IS NOT NULL AND port_call_id NOT IN (SELECT port_call_id FROM fact_port_calls WHERE port_call_id IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'port_key' AS column_name FROM fact_cargo_movements
WHERE port_key IS NOT NULL AND port_key NOT IN (SELECT port_key FROM dim_port WHERE port_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'terminal_key' AS column_name FROM fact_cargo_movements
WHERE terminal_key IS NOT NULL AND terminal_key NOT IN (SELECT terminal_key FROM dim_terminal WHERE terminal_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'vessel_key' AS column_name FROM fact_cargo_movements
WHERE vessel_key IS NOT NULL AND vessel_key NOT IN (SELECT vessel_key FROM dim_vessel WHERE vessel_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'carrier_key' AS column_name FROM fact_cargo_movements
WHERE carrier_key IS NOT NULL AND carrier_key NOT IN (SELECT carrier_key FROM dim_carrier WHERE carrier_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'cargo_type_key' AS column_name FROM fact_cargo_movements
WHERE cargo_type_key IS NOT NULL AND cargo_type_key NOT IN (SELECT cargo_type_key FROM dim_cargo_type WHERE cargo_type_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'route_key' AS column_name FROM fact_cargo_movements
WHERE route_key IS NOT NULL AND route_key NOT IN (SELECT route_key FROM dim_route WHERE route_key IS NOT NULL)
UNION
SELECT DISTINCT 'fact_cargo_movements' AS table_name, CAST(cargo_movement_id AS BIGINT) AS row_key, 'ship_size_class_key' AS column_name FROM fact_cargo_movements
WHERE ship_size_class_key IS NOT NULL AND ship_size_class_key NOT IN (SELECT ship_size_class_key FROM dim_ship_size_class WHERE ship_size_class_key IS NOT NULL)
