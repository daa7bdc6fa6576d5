-- Headline figures over the whole warehouse, written independently for DuckDB.
SELECT (SELECT CAST(coalesce(sum(teu_count), 0) AS BIGINT) FROM fact_cargo_movements) AS total_teu,
       count(*) AS total_calls,
       ((2000 * count(*) FILTER (WHERE is_delayed = 1) + count(*)) // (2 * count(*))) / 10.0 AS delay_rate_pct,
       (sign(sum(CAST(turnaround_hours * 100 AS BIGINT)))
        * ((2 * abs(sum(CAST(turnaround_hours * 100 AS BIGINT))) + count(turnaround_hours))
           // (2 * count(turnaround_hours)))) / 100.0 AS avg_turnaround_hours
FROM fact_port_calls
