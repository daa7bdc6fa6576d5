-- End-of-day occupancy of every active block for every day of the log, each day folded from the
-- commands received up to its end; written independently for DuckDB (one fold per day).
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
v AS (
    SELECT c.*, seq NOT IN (SELECT seq FROM r) AS valid, CAST(timezone('UTC', received_at) AS DATE) AS day FROM c
), days AS (
    SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
           AS day
    FROM v
), sub AS (
    SELECT d.day AS as_of, v.* EXCLUDE (day) FROM days d JOIN v ON v.day <= d.day WHERE v.valid
), g AS (
    SELECT as_of, container_number, min(seq) AS first_gate FROM sub WHERE kind = 'gate_in' GROUP BY 1, 2
), a AS (
    SELECT sub.* FROM sub JOIN g ON g.as_of = sub.as_of AND g.container_number = sub.container_number
    WHERE sub.seq >= g.first_gate
), st AS (
    SELECT as_of, container_number,
           arg_max(CASE WHEN kind = 'gate_in' THEN 'on-terminal' WHEN kind = 'move' THEN 'in-yard'
                        WHEN event_type IN ('gate-in', 'release') THEN 'on-terminal'
                        WHEN event_type = 'discharge' THEN 'at-quay' WHEN event_type = 'load' THEN 'loaded'
                        WHEN event_type IN ('shift', 'maintenance-block') THEN 'in-yard' ELSE 'departed' END, seq) AS status,
           arg_max(to_block, seq) FILTER (WHERE kind = 'move') AS block,
           arg_max(terminal_key, seq) FILTER (WHERE kind = 'gate_in') AS terminal
    FROM a GROUP BY 1, 2
), cnt AS (
    SELECT as_of, terminal, block, count(*) AS occupied FROM st
    WHERE block IS NOT NULL AND status NOT IN ('departed', 'loaded') GROUP BY 1, 2, 3
)
SELECT d.day, b.yard_block_id, b.terminal_key, b.block_code, b.row_count * b.bay_count * b.tier_count AS capacity,
       coalesce(n.occupied, 0) AS occupied,
       CASE WHEN b.row_count * b.bay_count * b.tier_count <> 0
            THEN ((2000 * coalesce(n.occupied, 0) + b.row_count * b.bay_count * b.tier_count)
                  // (2 * b.row_count * b.bay_count * b.tier_count)) / 10.0 END AS occupancy_pct
FROM days d CROSS JOIN ops_yard_block b
LEFT JOIN cnt n ON n.as_of = d.day AND n.terminal = b.terminal_key AND n.block = b.block_code
WHERE coalesce(b.is_active, true)
