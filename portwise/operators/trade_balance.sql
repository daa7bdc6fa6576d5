-- Annual import, export and transshipment TEU per port over months with calls, written
-- independently for DuckDB.
WITH active AS (
    SELECT DISTINCT port_key, year, month FROM fact_port_calls
    WHERE year BETWEEN 2022 AND 2024 AND port_key IN (SELECT port_key FROM dim_port)
), cargo AS (
    SELECT port_key, date_key // 10000 AS year, (date_key // 100) % 100 AS month,
           coalesce(sum(teu_count) FILTER (WHERE direction_key = 1), 0) AS imp,
           coalesce(sum(teu_count) FILTER (WHERE direction_key = 2), 0) AS exp,
           coalesce(sum(teu_count) FILTER (WHERE direction_key = 3), 0) AS tra
    FROM fact_cargo_movements GROUP BY 1, 2, 3
), annual AS (
    SELECT p.port_name, a.year, CAST(sum(coalesce(c.imp, 0)) AS BIGINT) AS annual_import_teu,
           CAST(sum(coalesce(c.exp, 0)) AS BIGINT) AS annual_export_teu,
           CAST(sum(coalesce(c.tra, 0)) AS BIGINT) AS annual_transshipment_teu
    FROM active a JOIN dim_port p ON p.port_key = a.port_key
    LEFT JOIN cargo c ON c.port_key = a.port_key AND c.year = a.year AND c.month = a.month
    GROUP BY p.port_name, a.year
)
SELECT *, CASE WHEN annual_export_teu > 0
               THEN ((200 * annual_import_teu + annual_export_teu) // (2 * annual_export_teu)) / 100.0 END
          AS import_export_ratio
FROM annual
