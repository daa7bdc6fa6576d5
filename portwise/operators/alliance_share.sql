-- TEU per alliance over the market-share mart; written independently for DuckDB.
WITH mart AS (
WITH joined AS (
    SELECT c.port_key, c.carrier_key, c.date_key // 10000 AS year, c.port_call_id, m.teu_count, m.weight_tonnes
    FROM fact_cargo_movements m JOIN fact_port_calls c ON c.port_call_id = m.port_call_id
    WHERE c.date_key BETWEEN 20220101 AND 20241231
), g AS (
    SELECT p.port_name, k.carrier_name, k.alliance, j.year,
           CAST(sum(j.teu_count) AS BIGINT) AS carrier_teu,
           CAST(sum(j.weight_tonnes) AS DOUBLE) AS carrier_weight_tonnes,
           count(DISTINCT j.port_call_id) AS carrier_calls
    FROM joined j JOIN dim_port p ON p.port_key = j.port_key JOIN dim_carrier k ON k.carrier_key = j.carrier_key
    GROUP BY p.port_name, k.carrier_name, k.alliance, j.year
), t AS (
    SELECT *, sum(carrier_teu) OVER (PARTITION BY port_name, year) AS all_teu,
              sum(carrier_calls) OVER (PARTITION BY port_name, year) AS all_calls
    FROM g
)
SELECT port_name, carrier_name, alliance, year, carrier_teu, carrier_weight_tonnes, carrier_calls,
       CASE WHEN all_teu <> 0 THEN sign(carrier_teu * all_teu) * ((20000 * abs(carrier_teu) + abs(all_teu)) // (2 * abs(all_teu))) / 100.0 END
           AS teu_share_pct,
       CASE WHEN all_calls <> 0 THEN ((20000 * carrier_calls + all_calls) // (2 * all_calls)) / 100.0 END AS call_share_pct
FROM t
), a AS (
    SELECT alliance, CAST(sum(carrier_teu) AS BIGINT) AS alliance_teu FROM mart GROUP BY alliance
), t AS (SELECT sum(alliance_teu) AS all_teu FROM a)
SELECT alliance, alliance_teu,
       CASE WHEN all_teu <> 0 THEN sign(10000 * alliance_teu) * sign(all_teu) * ((2 * abs(10000 * alliance_teu) + abs(all_teu)) // (2 * abs(all_teu))) / 100.0 END AS teu_share_pct
FROM a, t
