-- Terminal × year × quarter KPIs with crane productivity, written independently for DuckDB.
-- R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH calls AS (
    SELECT terminal_key, port_key, year, (month - 1) // 3 + 1 AS quarter, count(*) AS n,
           count(*) FILTER (WHERE is_delayed = 1) AS delayed,
           sum(CAST(berth_waiting_hours * 100 AS BIGINT)) AS w, count(berth_waiting_hours) AS wn,
           sum(CAST(at_berth_hours * 100 AS BIGINT)) AS b, count(at_berth_hours) AS bn,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn,
           sum(crane_moves_total) AS mv, count(crane_moves_total) AS mn
    FROM fact_port_calls GROUP BY 1, 2, 3, 4
), cargo AS (
    SELECT terminal_key, date_key // 10000 AS year, (((date_key // 100) % 100) - 1) // 3 + 1 AS quarter,
           sum(teu_count) AS teu, sum(weight_tonnes) AS weight
    FROM fact_cargo_movements GROUP BY 1, 2, 3
), r AS (
    SELECT c.*, CASE WHEN c.bn > 0 THEN sign(c.b) * ((2 * abs(c.b) + c.bn) // (2 * c.bn)) END AS berth_cents,
           CASE WHEN c.mn > 0 THEN sign(c.mv) * ((2 * abs(c.mv) + c.mn) // (2 * c.mn)) END AS moves
    FROM calls c
)
SELECT p.port_name, t.terminal_name, t.terminal_type, t.crane_count, r.year, r.quarter, r.n AS total_calls,
       CAST(coalesce(g.teu, 0) AS BIGINT) AS total_teu, CAST(coalesce(g.weight, 0) AS DOUBLE) AS total_weight_tonnes,
       CASE WHEN r.wn > 0 THEN sign(r.w) * ((2 * abs(r.w) + r.wn) // (2 * r.wn)) / 100.0 END AS avg_waiting_hours,
       r.berth_cents / 100.0 AS avg_berth_hours,
       CASE WHEN r.tn > 0 THEN sign(r.t) * ((2 * abs(r.t) + r.tn) // (2 * r.tn)) / 100.0 END AS avg_turnaround_hours,
       CAST(r.moves AS DOUBLE) AS avg_crane_moves,
       CASE WHEN t.crane_count > 0 AND r.berth_cents > 0
            THEN sign(r.moves) * ((2 * 10000 * abs(r.moves) + t.crane_count * r.berth_cents)
                                  // (2 * t.crane_count * r.berth_cents)) / 100.0 END AS crane_moves_per_crane_per_hour,
       ((2000 * r.delayed + r.n) // (2 * r.n)) / 10.0 AS delay_rate_pct
FROM r
JOIN dim_terminal t ON t.terminal_key = r.terminal_key
JOIN dim_port p ON p.port_key = r.port_key
LEFT JOIN cargo g ON g.terminal_key = r.terminal_key AND g.year = r.year AND g.quarter = r.quarter
