-- Rows per table of an all-or-nothing warehouse load: none when any row, key or reference rule of
-- the nine tables is broken; written independently for DuckDB.
WITH row_rules AS (
WITH calls AS (
    SELECT port_call_id AS k, arrival_datetime, berth_datetime, departure_datetime,
           coalesce(berth_waiting_hours, 0) AS w, coalesce(at_berth_hours, 0) AS b, coalesce(is_delayed, 0) AS d
    FROM fact_port_calls
), cargo AS (
    SELECT cargo_movement_id AS k, coalesce(teu_count, 0) AS teu, coalesce(weight_tonnes, 0) AS wt,
           coalesce(cargo_value_usd, 0) AS v, coalesce(is_hazardous, 0) AS h
    FROM fact_cargo_movements
)
SELECT 'fact_port_calls' AS table_name, k AS row_key, 'not_null' AS rule FROM calls
    WHERE berth_datetime IS NULL OR departure_datetime IS NULL
UNION ALL SELECT 'fact_port_calls', k, 'berth_ge_arrival' FROM calls WHERE berth_datetime < arrival_datetime
UNION ALL SELECT 'fact_port_calls', k, 'departure_ge_berth' FROM calls WHERE departure_datetime < berth_datetime
UNION ALL SELECT 'fact_port_calls', k, 'waiting_ge_0' FROM calls WHERE w < 0
UNION ALL SELECT 'fact_port_calls', k, 'at_berth_ge_0' FROM calls WHERE b < 0
UNION ALL SELECT 'fact_port_calls', k, 'is_delayed_01' FROM calls WHERE d NOT IN (0, 1)
UNION ALL SELECT 'fact_cargo_movements', k, 'teu_ge_0' FROM cargo WHERE teu < 0
UNION ALL SELECT 'fact_cargo_movements', k, 'weight_ge_0' FROM cargo WHERE wt < 0
UNION ALL SELECT 'fact_cargo_movements', k, 'value_ge_0' FROM cargo WHERE v < 0
UNION ALL SELECT 'fact_cargo_movements', k, 'is_hazardous_01' FROM cargo WHERE h NOT IN (0, 1)
UNION ALL SELECT 'ops_yard_block', yard_block_id, 'rows_gt_0' FROM ops_yard_block WHERE row_count <= 0
UNION ALL SELECT 'ops_yard_block', yard_block_id, 'bays_gt_0' FROM ops_yard_block WHERE bay_count <= 0
UNION ALL SELECT 'ops_yard_block', yard_block_id, 'tiers_gt_0' FROM ops_yard_block WHERE tier_count <= 0
UNION ALL SELECT 'ops_yard_block', yard_block_id, 'block_type_enum' FROM ops_yard_block
    WHERE block_type NOT IN ('import', 'export', 'reefer', 'hazmat', 'empty')
), keys AS (
SELECT 'dim_port' AS table_name, 'port_key' AS key_name, coalesce(CAST(port_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_port GROUP BY port_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_port' AS table_name, 'port_code' AS key_name, coalesce(CAST(port_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_port GROUP BY port_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_terminal' AS table_name, 'terminal_key' AS key_name, coalesce(CAST(terminal_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_terminal GROUP BY terminal_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_terminal' AS table_name, 'terminal_code' AS key_name, coalesce(CAST(terminal_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_terminal GROUP BY terminal_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_vessel' AS table_name, 'vessel_key' AS key_name, coalesce(CAST(vessel_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_vessel GROUP BY vessel_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_vessel' AS table_name, 'imo_number' AS key_name, coalesce(CAST(imo_number AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_vessel GROUP BY imo_number HAVING count(*) > 1
UNION ALL
SELECT 'dim_carrier' AS table_name, 'carrier_key' AS key_name, coalesce(CAST(carrier_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_carrier GROUP BY carrier_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_carrier' AS table_name, 'carrier_code' AS key_name, coalesce(CAST(carrier_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_carrier GROUP BY carrier_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_route' AS table_name, 'route_key' AS key_name, coalesce(CAST(route_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_route GROUP BY route_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_route' AS table_name, 'route_code' AS key_name, coalesce(CAST(route_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_route GROUP BY route_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_cargo_type' AS table_name, 'cargo_type_key' AS key_name, coalesce(CAST(cargo_type_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_cargo_type GROUP BY cargo_type_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_cargo_type' AS table_name, 'cargo_type_code' AS key_name, coalesce(CAST(cargo_type_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_cargo_type GROUP BY cargo_type_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_ship_size_class' AS table_name, 'ship_size_class_key' AS key_name, coalesce(CAST(ship_size_class_key AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_ship_size_class GROUP BY ship_size_class_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_ship_size_class' AS table_name, 'class_name' AS key_name, coalesce(CAST(class_name AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM dim_ship_size_class GROUP BY class_name HAVING count(*) > 1
UNION ALL
SELECT 'ops_yard_block' AS table_name, 'yard_block_id' AS key_name, coalesce(CAST(yard_block_id AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM ops_yard_block GROUP BY yard_block_id HAVING count(*) > 1
UNION ALL
SELECT 'ops_yard_block' AS table_name, 'terminal_key+block_code' AS key_name, coalesce(CAST(terminal_key AS VARCHAR), '') || '|' || coalesce(CAST(block_code AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM ops_yard_block GROUP BY terminal_key, block_code HAVING count(*) > 1
UNION ALL
SELECT 'fact_port_calls' AS table_name, 'port_call_id' AS key_name, coalesce(CAST(port_call_id AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM fact_port_calls GROUP BY port_call_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_cargo_movements' AS table_name, 'cargo_movement_id' AS key_name, coalesce(CAST(cargo_movement_id AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM fact_cargo_movements GROUP BY cargo_movement_id HAVING count(*) > 1
), refs AS (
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
), broken AS (
    SELECT table_name FROM row_rules UNION ALL SELECT table_name FROM keys UNION ALL SELECT table_name FROM refs
), counts AS (
    SELECT 'dim_port' AS table_name, count(*) AS rows_loaded FROM dim_port
    UNION ALL SELECT 'dim_terminal', count(*) FROM dim_terminal
    UNION ALL SELECT 'dim_ship_size_class', count(*) FROM dim_ship_size_class
    UNION ALL SELECT 'dim_vessel', count(*) FROM dim_vessel
    UNION ALL SELECT 'dim_carrier', count(*) FROM dim_carrier
    UNION ALL SELECT 'dim_route', count(*) FROM dim_route
    UNION ALL SELECT 'dim_cargo_type', count(*) FROM dim_cargo_type
    UNION ALL SELECT 'fact_port_calls', count(*) FROM fact_port_calls
    UNION ALL SELECT 'fact_cargo_movements', count(*) FROM fact_cargo_movements
)
SELECT table_name, rows_loaded FROM counts
WHERE NOT EXISTS (SELECT 1 FROM broken WHERE table_name IN ('dim_port', 'dim_terminal', 'dim_ship_size_class', 'dim_vessel', 'dim_carrier', 'dim_route', 'dim_cargo_type', 'fact_port_calls', 'fact_cargo_movements'))
