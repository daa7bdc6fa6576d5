-- Each call with the same ship's call before it.
WITH calls AS (
    SELECT c.*, v.imo_number, row_number() OVER (PARTITION BY v.imo_number ORDER BY arrival_datetime, port_call_id) AS n
    FROM fact_port_calls c JOIN dim_vessel v USING (vessel_key)
), legs AS (
    SELECT b.port_call_id, b.imo_number, a.port_call_id AS previous_call_id, a.port_key AS from_port_key,
           b.port_key AS to_port_key, date_diff('microsecond', a.departure_datetime, b.arrival_datetime) AS micros
    FROM calls a JOIN calls b ON b.imo_number = a.imo_number AND b.n = a.n + 1
)
SELECT * EXCLUDE (micros),
       CAST(sign(micros) * ((abs(micros) * 200 + 3600000000) // 7200000000) AS DECIMAL(18, 2)) / 100 AS sea_hours
FROM legs
