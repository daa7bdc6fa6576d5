-- Unweighted means of the vessel performance mart per size class and alliance; written independently for DuckDB.
WITH mart AS (
WITH calls AS (
    SELECT carrier_key, ship_size_class_key, port_key, year, count(*) AS n, sum(is_delayed) AS delayed,
           sum(CAST(berth_waiting_hours * 100 AS BIGINT)) AS w, count(berth_waiting_hours) AS wn,
           sum(CAST(at_berth_hours * 100 AS BIGINT)) AS b, count(at_berth_hours) AS bn,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn,
           sum(CAST(delay_hours * 100 AS BIGINT)) AS dh, count(delay_hours) AS dn,
           sum(crane_moves_total) AS mv, count(crane_moves_total) AS mn
    FROM fact_port_calls GROUP BY 1, 2, 3, 4
), cargo AS (
    SELECT carrier_key, ship_size_class_key, port_key, date_key // 10000 AS year,
           sum(teu_count) AS teu, sum(weight_tonnes) AS weight
    FROM fact_cargo_movements GROUP BY 1, 2, 3, 4
)
SELECT k.carrier_name, k.alliance, k.hq_country, s.class_name AS ship_size_class, p.port_name, c.year,
       c.n AS total_calls, c.delayed AS delayed_calls,
       sign(c.delayed) * ((2000 * abs(c.delayed) + c.n) // (2 * c.n)) / 10.0 AS delay_rate_pct,
       CASE WHEN c.wn > 0 THEN sign(c.w) * ((2 * abs(c.w) + c.wn) // (2 * c.wn)) / 100.0 END AS avg_waiting_hours,
       CASE WHEN c.bn > 0 THEN sign(c.b) * ((2 * abs(c.b) + c.bn) // (2 * c.bn)) / 100.0 END AS avg_berth_hours,
       CASE WHEN c.tn > 0 THEN sign(c.t) * ((2 * abs(c.t) + c.tn) // (2 * c.tn)) / 100.0 END AS avg_turnaround_hours,
       CASE WHEN c.dn > 0 THEN sign(c.dh) * ((2 * abs(c.dh) + c.dn) // (2 * c.dn)) / 100.0 END AS avg_delay_hours,
       CASE WHEN c.mn > 0 THEN CAST(sign(c.mv) * ((2 * abs(c.mv) + c.mn) // (2 * c.mn)) AS DOUBLE) END AS avg_crane_moves,
       CAST(coalesce(g.teu, 0) AS BIGINT) AS total_teu, CAST(coalesce(g.weight, 0) AS DOUBLE) AS total_weight_tonnes,
       CAST(sign(coalesce(g.teu, 0)) * ((2 * abs(coalesce(g.teu, 0)) + c.n) // (2 * c.n)) AS DOUBLE) AS avg_teu_per_call
FROM calls c
JOIN dim_carrier k ON k.carrier_key = c.carrier_key
JOIN dim_ship_size_class s ON s.ship_size_class_key = c.ship_size_class_key
JOIN dim_port p ON p.port_key = c.port_key
LEFT JOIN cargo g ON g.carrier_key = c.carrier_key AND g.ship_size_class_key = c.ship_size_class_key
                 AND g.port_key = c.port_key AND g.year = c.year
), g AS (
    SELECT ship_size_class, alliance, CAST(sum(total_calls) AS BIGINT) AS total_calls, count(*) AS mart_rows,
           sum(CAST(round(avg_berth_hours * 100) AS BIGINT)) AS b, count(avg_berth_hours) AS bn,
           sum(CAST(round(avg_turnaround_hours * 100) AS BIGINT)) AS t, count(avg_turnaround_hours) AS tn,
           sum(CAST(round(avg_waiting_hours * 100) AS BIGINT)) AS w, count(avg_waiting_hours) AS wn,
           sum(CAST(round(delay_rate_pct * 10) AS BIGINT)) AS d, count(delay_rate_pct) AS dn,
           sum(CAST(avg_teu_per_call AS BIGINT)) AS p, count(avg_teu_per_call) AS pn
    FROM mart GROUP BY ship_size_class, alliance
)
SELECT ship_size_class, alliance, total_calls, mart_rows,
       CASE WHEN bn > 0 THEN sign(b) * sign(10 * bn) * ((2 * abs(b) + abs(10 * bn)) // (2 * abs(10 * bn))) / 10.0 END AS avg_berth_hours,
       CASE WHEN tn > 0 THEN sign(t) * sign(10 * tn) * ((2 * abs(t) + abs(10 * tn)) // (2 * abs(10 * tn))) / 10.0 END AS avg_turnaround_hours,
       CASE WHEN wn > 0 THEN sign(w) * sign(10 * wn) * ((2 * abs(w) + abs(10 * wn)) // (2 * abs(10 * wn))) / 10.0 END AS avg_waiting_hours,
       CASE WHEN dn > 0 THEN sign(d) * sign(dn) * ((2 * abs(d) + abs(dn)) // (2 * abs(dn))) / 10.0 END AS avg_delay_rate_pct,
       CASE WHEN pn > 0 THEN CAST(sign(p) * sign(pn) * ((2 * abs(p) + abs(pn)) // (2 * abs(pn))) AS DOUBLE) END AS avg_teu_per_call
FROM g
