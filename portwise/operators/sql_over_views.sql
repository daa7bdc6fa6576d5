-- Carrier market share against service, from the SQL of both marts.
WITH share AS (
    SELECT carrier_name, year, CAST(coalesce(sum(carrier_teu), 0) AS BIGINT) AS carrier_teu
    FROM {mart_carrier_market_share} GROUP BY ALL
)
SELECT s.*, count(d.port_call_id) AS calls, count(*) FILTER (WHERE d.is_delayed = 1) AS delayed_calls,
       CAST(sign(sum(d.turnaround_hours)) * ((2 * abs(CAST(sum(d.turnaround_hours) * 100 AS HUGEINT)) + count(d.turnaround_hours))
            // nullif(2 * count(d.turnaround_hours), 0)) AS DECIMAL(18, 2)) / 100 AS avg_turnaround_hours
FROM share s LEFT JOIN {mart_vessel_dwell_analysis} d
    ON d.carrier_name = s.carrier_name AND year(d.arrival_datetime) = s.year
GROUP BY ALL
