-- The audit row of every accepted command, written independently for DuckDB.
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
gates AS (SELECT container_number, seq AS gate_seq, terminal_key AS gate_terminal FROM a WHERE kind = 'gate_in'),
placed AS (
    SELECT a.*, to_block || ':' || to_row || ':' || to_bay || ':' || to_tier AS target FROM a WHERE kind = 'move'
),
moves AS (
    SELECT p.*, lag(p.target) OVER (PARTITION BY p.container_number ORDER BY p.seq) AS previous_target
    FROM placed p
),
terminal_at AS (
    SELECT a.seq, t.gate_terminal AS terminal_key
    FROM a ASOF JOIN gates t ON t.container_number = a.container_number AND a.seq >= t.gate_seq
)
SELECT a.seq AS event_id, a.container_number,
       CASE WHEN a.kind = 'gate_in' THEN NULL ELSE a.port_call_id END AS port_call_id,
       CASE a.kind WHEN 'gate_in' THEN 'gate-in' WHEN 'move' THEN 'shift' ELSE a.event_type END AS event_type,
       CASE a.kind WHEN 'move' THEN m.previous_target WHEN 'event' THEN a.from_position END AS from_position,
       CASE a.kind WHEN 'move' THEN m.target WHEN 'event' THEN a.to_position END AS to_position,
       a.operator,
       CASE WHEN a.kind = 'event' THEN a.event_timestamp ELSE a.received_at END AS event_timestamp,
       a.received_at AS created_at, t.terminal_key
FROM a JOIN terminal_at t ON t.seq = a.seq LEFT JOIN moves m ON m.seq = a.seq
