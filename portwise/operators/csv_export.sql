-- The monthly throughput mart as the text a header CSV export holds (empty field for NULL); written
-- independently for DuckDB.
WITH mart AS (
WITH months AS (
    SELECT y AS year, m AS month FROM range(2022, 2025) t(y), range(1, 13) s(m)
), calls AS (
    SELECT port_key, year, month, count(*) AS n, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
           sum(CAST(berth_waiting_hours * 100 AS BIGINT)) AS w, count(berth_waiting_hours) AS wn,
           sum(CAST(at_berth_hours * 100 AS BIGINT)) AS b, count(at_berth_hours) AS bn,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn,
           sum(crane_moves_total) AS mv, count(crane_moves_total) AS mn
    FROM fact_port_calls GROUP BY port_key, year, month
), cargo AS (
    SELECT port_key, date_key // 10000 AS year, (date_key // 100) % 100 AS month,
           sum(teu_count) AS teu, sum(weight_tonnes) AS weight, sum(CAST(cargo_value_usd * 100 AS BIGINT)) AS cents,
           sum(teu_count) FILTER (WHERE direction_key = 1) AS imp,
           sum(teu_count) FILTER (WHERE direction_key = 2) AS exp,
           sum(teu_count) FILTER (WHERE direction_key = 3) AS tra,
           sum(is_hazardous) AS haz
    FROM fact_cargo_movements GROUP BY 1, 2, 3
)
SELECT p.port_name, p.country_name, p.continent, p.port_type, g.year, g.month,
       monthname(make_date(g.year, g.month, 1)) AS month_name, (g.month - 1) // 3 + 1 AS quarter,
       coalesce(c.n, 0) AS total_port_calls, coalesce(c.delayed, 0) AS delayed_calls,
       CASE WHEN c.n > 0 THEN ((2000 * c.delayed + c.n) // (2 * c.n)) / 10.0 END AS delay_rate_pct,
       coalesce(CASE WHEN c.wn > 0 THEN sign(c.w) * ((2 * abs(c.w) + c.wn) // (2 * c.wn)) / 100.0 END, 0) AS avg_waiting_hours,
       coalesce(CASE WHEN c.bn > 0 THEN sign(c.b) * ((2 * abs(c.b) + c.bn) // (2 * c.bn)) / 100.0 END, 0) AS avg_berth_hours,
       coalesce(CASE WHEN c.tn > 0 THEN sign(c.t) * ((2 * abs(c.t) + c.tn) // (2 * c.tn)) / 100.0 END, 0) AS avg_turnaround_hours,
       coalesce(CASE WHEN c.mn > 0 THEN CAST(sign(c.mv) * ((2 * abs(c.mv) + c.mn) // (2 * c.mn)) AS DOUBLE) END, 0) AS avg_crane_moves,
       CAST(coalesce(x.teu, 0) AS BIGINT) AS total_teu,
       CAST(coalesce(x.weight, 0) AS DOUBLE) AS total_weight_tonnes,
       CAST(coalesce(sign(x.cents) * ((2 * abs(x.cents) + 100) // 200), 0) AS DOUBLE) AS total_cargo_value_usd,
       CAST(coalesce(x.imp, 0) AS BIGINT) AS import_teu, CAST(coalesce(x.exp, 0) AS BIGINT) AS export_teu,
       CAST(coalesce(x.tra, 0) AS BIGINT) AS transshipment_teu, CAST(coalesce(x.haz, 0) AS BIGINT) AS hazardous_movements,
       CASE WHEN x.exp > 0 THEN ((200 * coalesce(x.imp, 0) + x.exp) // (2 * x.exp)) / 100.0 END AS import_export_ratio
FROM dim_port p CROSS JOIN months g
LEFT JOIN calls c ON c.port_key = p.port_key AND c.year = g.year AND c.month = g.month
LEFT JOIN cargo x ON x.port_key = p.port_key AND x.year = g.year AND x.month = g.month
)
SELECT port_name, CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month, CAST(total_teu AS VARCHAR) AS total_teu,
       CASE WHEN import_export_ratio IS NOT NULL THEN printf('%.2f', import_export_ratio) END AS import_export_ratio
FROM mart
