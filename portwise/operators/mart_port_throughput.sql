-- Port × month grid of 2022-2024 over staged calls and cargo (NULL measures as 0, rows without a
-- calendar date, port or call dropped), written independently for DuckDB.
-- R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH months AS (
    SELECT y AS year, m AS month FROM range(2022, 2025) t(y), range(1, 13) s(m)
), staged_calls AS (
    SELECT c.port_call_id, c.port_key, c.year, c.month, c.is_delayed,
           CAST(coalesce(c.berth_waiting_hours, 0) * 100 AS BIGINT) AS w,
           CAST(coalesce(c.at_berth_hours, 0) * 100 AS BIGINT) AS b,
           CAST(coalesce(c.turnaround_hours, 0) * 100 AS BIGINT) AS t,
           coalesce(c.crane_moves_total, 0) AS moves
    FROM fact_port_calls c JOIN dim_port p ON p.port_key = c.port_key
    WHERE c.date_key BETWEEN 20220101 AND 20241231
), rates AS (
    SELECT *, CASE WHEN b > 0 THEN sign(moves) * ((2 * 10000 * abs(moves) + b) // (2 * b)) END AS crane_cents
    FROM staged_calls
), calls AS (
    SELECT port_key, year, month, count(*) AS n, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
           sum(w) AS w, sum(b) AS b, sum(t) AS t, sum(crane_cents) AS cr, count(crane_cents) AS crn,
           count(*) FILTER (WHERE t < 2400) AS fast, count(*) FILTER (WHERE t >= 2400 AND t < 4800) AS normal,
           count(*) FILTER (WHERE t >= 4800 AND t < 7200) AS slow, count(*) FILTER (WHERE t >= 7200) AS very_slow
    FROM rates GROUP BY 1, 2, 3
), cargo AS (
    SELECT m.port_key, m.date_key // 10000 AS year, (m.date_key // 100) % 100 AS month,
           sum(coalesce(m.teu_count, 0)) AS teu, sum(coalesce(m.weight_tonnes, 0)) AS weight,
           sum(CAST(coalesce(m.cargo_value_usd, 0) * 100 AS BIGINT)) AS cents,
           sum(coalesce(m.teu_count, 0)) FILTER (WHERE m.direction_key = 1) AS imp,
           sum(coalesce(m.teu_count, 0)) FILTER (WHERE m.direction_key = 2) AS exp,
           sum(coalesce(m.teu_count, 0)) FILTER (WHERE m.direction_key = 3) AS tra,
           sum(coalesce(m.is_hazardous, 0)) AS haz
    FROM fact_cargo_movements m
    JOIN dim_port p ON p.port_key = m.port_key
    JOIN staged_calls s ON s.port_call_id = m.port_call_id
    WHERE m.date_key BETWEEN 20220101 AND 20241231
    GROUP BY 1, 2, 3
)
SELECT p.port_name, p.country_name, p.continent, p.port_type, g.year, g.month,
       monthname(make_date(g.year, g.month, 1)) AS month_name, (g.month - 1) // 3 + 1 AS quarter,
       coalesce(c.n, 0) AS total_calls, coalesce(c.delayed, 0) AS delayed_calls,
       CASE WHEN c.n > 0 THEN ((2000 * c.delayed + c.n) // (2 * c.n)) / 10.0 END AS delay_rate_pct,
       coalesce(sign(c.w) * ((2 * abs(c.w) + c.n) // (2 * c.n)) / 100.0, 0) AS avg_waiting_hours,
       coalesce(sign(c.b) * ((2 * abs(c.b) + c.n) // (2 * c.n)) / 100.0, 0) AS avg_berth_hours,
       coalesce(sign(c.t) * ((2 * abs(c.t) + c.n) // (2 * c.n)) / 100.0, 0) AS avg_turnaround_hours,
       coalesce(CASE WHEN c.crn > 0 THEN sign(c.cr) * ((2 * abs(c.cr) + 10 * c.crn) // (20 * c.crn)) / 10.0 END, 0)
           AS avg_crane_moves_per_hour,
       coalesce(c.fast, 0) AS fast_calls, coalesce(c.normal, 0) AS normal_calls, coalesce(c.slow, 0) AS slow_calls,
       coalesce(c.very_slow, 0) AS very_slow_calls,
       CAST(coalesce(x.teu, 0) AS BIGINT) AS total_teu, CAST(coalesce(x.weight, 0) AS DOUBLE) AS total_weight_tonnes,
       CAST(coalesce(sign(x.cents) * ((2 * abs(x.cents) + 100) // 200), 0) AS DOUBLE) AS total_cargo_value_usd,
       CAST(coalesce(x.imp, 0) AS BIGINT) AS import_teu, CAST(coalesce(x.exp, 0) AS BIGINT) AS export_teu,
       CAST(coalesce(x.tra, 0) AS BIGINT) AS transshipment_teu, CAST(coalesce(x.haz, 0) AS BIGINT) AS hazardous_movements,
       CASE WHEN x.exp > 0 THEN ((200 * coalesce(x.imp, 0) + x.exp) // (2 * x.exp)) / 100.0 END AS import_export_ratio
FROM dim_port p CROSS JOIN months g
LEFT JOIN calls c ON c.port_key = p.port_key AND c.year = g.year AND c.month = g.month
LEFT JOIN cargo x ON x.port_key = p.port_key AND x.year = g.year AND x.month = g.month
