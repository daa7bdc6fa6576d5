-- Route × port × direction × quarter cargo with the same route-port-quarter's call figures,
-- written independently for DuckDB. R(n, d) = sign(n) * ((2·|n| + d) // (2·d)).
WITH cargo AS (
    SELECT route_key, port_key, direction_key, date_key // 10000 AS year,
           (((date_key // 100) % 100) - 1) // 3 + 1 AS quarter,
           count(*) AS movement_count, sum(teu_count) AS teu, sum(weight_tonnes) AS weight,
           sum(CAST(cargo_value_usd * 100 AS BIGINT)) AS cents
    FROM fact_cargo_movements WHERE direction_key IN (1, 2, 3, 4)
    GROUP BY 1, 2, 3, 4, 5
), calls AS (
    SELECT route_key, port_key, year, (month - 1) // 3 + 1 AS quarter, count(*) AS n, sum(is_delayed) AS delayed,
           sum(CAST(berth_waiting_hours * 100 AS BIGINT)) AS w, count(berth_waiting_hours) AS wn,
           sum(CAST(turnaround_hours * 100 AS BIGINT)) AS t, count(turnaround_hours) AS tn
    FROM fact_port_calls GROUP BY 1, 2, 3, 4
), joined AS (
    SELECT r.route_name, r.trade_lane, r.origin_region, r.destination_region, r.avg_transit_days, p.port_name,
           CASE g.direction_key WHEN 1 THEN 'Import' WHEN 2 THEN 'Export' WHEN 3 THEN 'Transshipment' ELSE 'Coastal' END
               AS direction_name,
           g.year, g.quarter, g.movement_count, CAST(g.teu AS BIGINT) AS total_teu,
           CAST(g.weight AS DOUBLE) AS total_weight_tonnes,
           CAST(sign(g.cents) * ((2 * abs(g.cents) + 100) // 200) AS DOUBLE) AS total_value_usd,
           coalesce(CASE WHEN c.wn > 0 THEN sign(c.w) * ((2 * abs(c.w) + c.wn) // (2 * c.wn)) END, 0) AS wait_cents,
           coalesce(CASE WHEN c.tn > 0 THEN sign(c.t) * ((2 * abs(c.t) + c.tn) // (2 * c.tn)) / 100.0 END, 0)
               AS avg_turnaround_hours,
           coalesce(CASE WHEN c.n > 0 THEN sign(c.delayed) * ((2000 * abs(c.delayed) + c.n) // (2 * c.n)) / 10.0 END, 0)
               AS delay_rate_pct
    FROM cargo g
    JOIN dim_route r ON r.route_key = g.route_key
    JOIN dim_port p ON p.port_key = g.port_key
    LEFT JOIN calls c ON c.route_key = g.route_key AND c.port_key = g.port_key AND c.year = g.year
                     AND c.quarter = g.quarter
)
SELECT route_name, trade_lane, origin_region, destination_region, avg_transit_days, port_name, direction_name,
       year, quarter, movement_count, total_teu, total_weight_tonnes, total_value_usd,
       wait_cents / 100.0 AS avg_waiting_hours, avg_turnaround_hours, delay_rate_pct,
       CASE WHEN avg_transit_days <> 0
            THEN sign(wait_cents) * ((2 * 100 * abs(wait_cents) + 24 * avg_transit_days) // (2 * 24 * avg_transit_days)) / 100.0
       END AS congestion_index_pct
FROM joined
