-- Annual port throughput in thousands of TEU, million tonnes and billion dollars, written
-- independently for DuckDB. R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH calls AS (
    SELECT port_key, year, count(*) AS n, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn
    FROM fact_port_calls GROUP BY port_key, year
), cargo AS (
    SELECT port_key, date_key // 10000 AS year, coalesce(sum(teu_count), 0) AS teu,
           coalesce(sum(CAST(weight_tonnes * 100 AS BIGINT)), 0) AS weight_cents,
           coalesce(sum(CAST(cargo_value_usd * 100 AS BIGINT)), 0) AS value_cents
    FROM fact_cargo_movements GROUP BY 1, 2
), j AS (
    SELECT p.port_name, c.year, c.n, c.delayed, c.t, c.tn, coalesce(g.teu, 0) AS teu,
           coalesce(g.weight_cents, 0) AS w, sign(coalesce(g.value_cents, 0)) * ((2 * abs(coalesce(g.value_cents, 0)) + 100) // 200) AS dollars
    FROM calls c JOIN dim_port p ON p.port_key = c.port_key
    LEFT JOIN cargo g ON g.port_key = c.port_key AND g.year = c.year
)
SELECT port_name, year, n AS total_calls, CAST(teu AS BIGINT) AS total_teu,
       sign(teu) * ((2 * 10 * abs(teu) + 1000) // 2000) / 10.0 AS total_teu_k,
       sign(w) * ((2 * abs(w) + 1000000) // 2000000) / 100.0 AS total_weight_mt,
       sign(dollars) * ((2 * 100 * abs(dollars) + 1000000000) // 2000000000) / 100.0 AS total_value_bln_usd,
       ((2000 * delayed + n) // (2 * n)) / 10.0 AS delay_rate_pct,
       CASE WHEN tn > 0 THEN sign(t) * ((2 * abs(t) + tn) // (2 * tn)) / 100.0 END AS avg_turnaround_hours
FROM j
