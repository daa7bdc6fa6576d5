-- TEU per port and year over the annual comparison; written independently for DuckDB.
WITH mart AS (
WITH calls AS (
    SELECT port_key, year,
           count(*) AS total_calls,
           count(*) FILTER (WHERE is_delayed = 1) AS delayed,
           sum(CAST(berth_waiting_hours * 100 AS BIGINT)) AS wait_cents, count(berth_waiting_hours) AS wait_n,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS turn_cents, count(turnaround_hours) AS turn_n,
           sum(crane_moves_total) AS moves, count(crane_moves_total) AS moves_n
    FROM fact_port_calls
    GROUP BY port_key, year
), cargo AS (
    SELECT port_key, date_key // 10000 AS year,
           sum(teu_count) AS teu,
           sum(weight_tonnes) AS weight,
           sum(CAST(cargo_value_usd * 100 AS BIGINT)) AS value_cents
    FROM fact_cargo_movements
    GROUP BY port_key, date_key // 10000
)
SELECT p.port_name, p.country_name, p.continent, p.port_type, c.year,
       c.total_calls,
       CAST(coalesce(g.teu, 0) AS BIGINT) AS total_teu,
       CAST(coalesce(g.weight, 0) AS DOUBLE) AS total_weight_tonnes,
       CAST(coalesce(sign(g.value_cents) * ((2 * abs(g.value_cents) + 100) // 200), 0) AS DOUBLE) AS total_cargo_value_usd,
       CASE WHEN c.wait_n > 0 THEN sign(c.wait_cents) * ((2 * abs(c.wait_cents) + c.wait_n) // (2 * c.wait_n)) / 100.0 END
           AS avg_waiting_hours,
       CASE WHEN c.turn_n > 0 THEN sign(c.turn_cents) * ((2 * abs(c.turn_cents) + c.turn_n) // (2 * c.turn_n)) / 100.0 END
           AS avg_turnaround_hours,
       CASE WHEN c.moves_n > 0 THEN CAST(sign(c.moves) * ((2 * abs(c.moves) + c.moves_n) // (2 * c.moves_n)) AS DOUBLE) END
           AS avg_crane_moves,
       ((2000 * c.delayed + c.total_calls) // (2 * c.total_calls)) / 10.0 AS delay_rate_pct,
       CASE WHEN p.annual_capacity_teu > 0
            THEN ((2000 * coalesce(g.teu, 0) + p.annual_capacity_teu) // (2 * p.annual_capacity_teu)) / 10.0 END
           AS capacity_utilisation_pct
FROM calls c
JOIN dim_port p ON p.port_key = c.port_key
LEFT JOIN cargo g ON g.port_key = c.port_key AND g.year = c.year
)
SELECT port_name, year, total_teu FROM mart
