-- Row-rule violations after declared defaults, written independently for DuckDB.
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
