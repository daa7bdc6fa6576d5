-- The container master folded from the command log in seq order, written independently for DuckDB:
-- accepted commands are valid ones from the container's first valid gate-in on.
WITH c AS (
    SELECT DISTINCT ON (seq) * REPLACE (upper(container_number) AS container_number) FROM yard_commands ORDER BY seq
),
r AS (
    SELECT seq, 'container_number' AS reason FROM c WHERE length(upper(container_number)) IS DISTINCT FROM 11
    UNION ALL SELECT seq, 'operator' FROM c WHERE operator IS NULL OR length(operator) NOT BETWEEN 1 AND 100
    UNION ALL SELECT seq, 'iso_type_code' FROM c WHERE kind = 'gate_in' AND (iso_type_code IS NULL OR length(iso_type_code) <> 4)
    UNION ALL SELECT seq, 'size_range' FROM c WHERE kind = 'gate_in' AND (size_feet IS NULL OR size_feet NOT BETWEEN 20 AND 48)
    UNION ALL SELECT seq, 'size_value' FROM c WHERE kind = 'gate_in' AND (size_feet IS NULL OR size_feet NOT IN (20, 40, 45, 48))
    UNION ALL SELECT seq, 'port_key' FROM c WHERE kind = 'gate_in'
        AND (port_key IS NULL OR port_key <= 0 OR port_key NOT IN (SELECT port_key FROM dim_port))
    UNION ALL SELECT seq, 'terminal_key' FROM c WHERE kind = 'gate_in'
        AND (terminal_key IS NULL OR terminal_key <= 0 OR terminal_key NOT IN (SELECT terminal_key FROM dim_terminal))
    UNION ALL SELECT seq, 'carrier_key' FROM c WHERE kind = 'gate_in'
        AND (carrier_key IS NULL OR carrier_key <= 0 OR carrier_key NOT IN (SELECT carrier_key FROM dim_carrier))
    UNION ALL SELECT seq, 'cargo_value' FROM c WHERE kind = 'gate_in' AND coalesce(cargo_value_usd, 0) < 0
    UNION ALL SELECT seq, 'to_block' FROM c WHERE kind = 'move' AND (to_block IS NULL OR length(to_block) NOT BETWEEN 1 AND 10)
    UNION ALL SELECT seq, 'position' FROM c WHERE kind = 'move'
        AND (to_row IS NULL OR to_bay IS NULL OR to_tier IS NULL OR to_row <= 0 OR to_bay <= 0 OR to_tier <= 0)
    UNION ALL SELECT seq, 'event_type' FROM c WHERE kind = 'event' AND (event_type IS NULL OR event_type NOT IN
        ('gate-in', 'discharge', 'load', 'shift', 'gate-out', 'maintenance-block', 'release'))
    UNION ALL SELECT seq, 'event_timestamp' FROM c WHERE kind = 'event' AND event_timestamp IS NULL
    UNION ALL SELECT seq, 'port_call_id' FROM c WHERE kind IN ('move', 'event') AND port_call_id IS NOT NULL
        AND port_call_id NOT IN (SELECT port_call_id FROM fact_port_calls)
),
v AS (SELECT c.*, seq NOT IN (SELECT seq FROM r) AS valid FROM c),
g AS (SELECT container_number, min(seq) AS first_gate FROM v WHERE valid AND kind = 'gate_in' GROUP BY 1),
a AS (SELECT v.* FROM v JOIN g ON g.container_number = v.container_number WHERE v.valid AND v.seq >= g.first_gate),
state AS (
    SELECT container_number,
           arg_min(iso_type_code, seq) FILTER (WHERE kind = 'gate_in') AS iso_type_code,
           arg_min(size_feet, seq) FILTER (WHERE kind = 'gate_in') AS size_feet,
           arg_max(CASE WHEN kind = 'gate_in' THEN 'on-terminal' WHEN kind = 'move' THEN 'in-yard'
                        WHEN event_type IN ('gate-in', 'release') THEN 'on-terminal'
                        WHEN event_type = 'discharge' THEN 'at-quay' WHEN event_type = 'load' THEN 'loaded'
                        WHEN event_type IN ('shift', 'maintenance-block') THEN 'in-yard' ELSE 'departed' END, seq) AS status,
           arg_max(to_block, seq) FILTER (WHERE kind = 'move') AS current_block,
           arg_max(to_row, seq) FILTER (WHERE kind = 'move') AS current_row,
           arg_max(to_bay, seq) FILTER (WHERE kind = 'move') AS current_bay,
           arg_max(to_tier, seq) FILTER (WHERE kind = 'move') AS current_tier,
           arg_max(port_key, seq) FILTER (WHERE kind = 'gate_in') AS port_key,
           arg_max(terminal_key, seq) FILTER (WHERE kind = 'gate_in') AS terminal_key,
           CAST(NULL AS INTEGER) AS vessel_key,
           arg_min(carrier_key, seq) FILTER (WHERE kind = 'gate_in') AS carrier_key,
           arg_min(coalesce(is_hazardous, false), seq) FILTER (WHERE kind = 'gate_in') AS is_hazardous,
           arg_min(coalesce(is_reefer, false), seq) FILTER (WHERE kind = 'gate_in') AS is_reefer,
           CAST(arg_min(coalesce(cargo_value_usd, 0), seq) FILTER (WHERE kind = 'gate_in') AS DOUBLE) AS cargo_value_usd,
           arg_min(received_at, seq) FILTER (WHERE kind = 'gate_in') AS created_at
    FROM a GROUP BY container_number
)
SELECT * FROM state
