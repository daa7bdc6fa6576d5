-- Each month with calls as a percentage of its port-year's mean monthly TEU, written independently
-- for DuckDB. R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH active AS (
    SELECT port_key, year, month, count(*) AS calls FROM fact_port_calls
    WHERE year BETWEEN 2022 AND 2024 AND month BETWEEN 1 AND 12 GROUP BY 1, 2, 3
), teu AS (
    SELECT port_key, date_key // 10000 AS year, (date_key // 100) % 100 AS month, coalesce(sum(teu_count), 0) AS teu
    FROM fact_cargo_movements GROUP BY 1, 2, 3
), m AS (
    SELECT p.port_name, a.year, a.month, a.calls, CAST(coalesce(t.teu, 0) AS BIGINT) AS teu
    FROM active a JOIN dim_port p ON p.port_key = a.port_key
    LEFT JOIN teu t ON t.port_key = a.port_key AND t.year = a.year AND t.month = a.month
), w AS (
    SELECT *, sum(teu) OVER (PARTITION BY port_name, year) AS s, count(*) OVER (PARTITION BY port_name, year) AS n
    FROM m
)
SELECT port_name, year, month, monthname(make_date(year, month, 1)) AS month_name, (month - 1) // 3 + 1 AS quarter,
       teu AS total_teu, calls AS total_calls,
       CASE WHEN s <> 0 THEN sign(teu) * sign(s) * ((2 * 1000 * abs(teu) * n + abs(s)) // (2 * abs(s))) / 10.0 END
           AS seasonality_index
FROM w
