-- Headline figures for port 1 over the twelve months ending with the latest call month, written
-- independently for DuckDB.
WITH last AS (SELECT max(year * 12 + month - 1) AS l FROM fact_port_calls),
calls AS (
    SELECT * FROM fact_port_calls, last WHERE port_key = 1 AND year * 12 + month - 1 BETWEEN l - 11 AND l
), cargo AS (
    SELECT * FROM fact_cargo_movements, last
    WHERE port_key = 1 AND (date_key // 10000) * 12 + (date_key // 100) % 100 - 1 BETWEEN l - 11 AND l
)
SELECT printf('%04d-%02d', (l - 11) // 12, (l - 11) % 12 + 1) AS first_month,
       printf('%04d-%02d', l // 12, l % 12 + 1) AS last_month,
       (SELECT CAST(coalesce(sum(teu_count), 0) AS BIGINT) FROM cargo) AS total_teu,
       (SELECT count(*) FROM calls) AS total_calls,
       (SELECT ((2000 * count(*) FILTER (WHERE is_delayed = 1) + count(*)) // (2 * count(*))) / 10.0 FROM calls)
           AS delay_rate_pct,
       (SELECT sign(sum(CAST(turnaround_hours * 100 AS BIGINT)))
               * ((2 * abs(sum(CAST(turnaround_hours * 100 AS BIGINT))) + count(turnaround_hours))
                  // (2 * count(turnaround_hours))) / 100.0 FROM calls) AS avg_turnaround_hours
FROM last
