-- Cargo batches outside 8 to 25 tonnes per TEU after rounding to 2 places, written independently for DuckDB.
WITH r AS (
    SELECT cargo_movement_id, port_call_id, cargo_type_key, teu_count, weight_tonnes,
           sign(CAST(weight_tonnes * 100 AS BIGINT))
             * ((2 * abs(CAST(weight_tonnes * 100 AS BIGINT)) + teu_count) // (2 * teu_count)) AS ratio_cents
    FROM fact_cargo_movements
    WHERE teu_count > 0 AND weight_tonnes IS NOT NULL
)
SELECT cargo_movement_id, port_call_id, cargo_type_key, teu_count, CAST(weight_tonnes AS DOUBLE) AS weight_tonnes,
       ratio_cents / 100.0 AS tonnes_per_teu
FROM r
WHERE ratio_cents < 800 OR ratio_cents > 2500
