-- The count at berth only rises when a ship berths or a day begins, so it suffices to look at those moments.
WITH days AS (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
stays AS (
    SELECT terminal_key, berth_datetime AS b, departure_datetime AS d FROM fact_port_calls WHERE departure_datetime > berth_datetime
), moments AS (
    SELECT DISTINCT terminal_key, CAST(b AS DATE) AS day, b AS moment FROM stays
    UNION SELECT terminal_key, day, CAST(day AS TIMESTAMP) FROM dim_terminal CROSS JOIN days
), counted AS (
    SELECT m.terminal_key, m.day, m.moment, count(*) AS calls
    FROM moments m JOIN stays s ON s.terminal_key = m.terminal_key AND s.b <= m.moment AND s.d > m.moment
    GROUP BY ALL
), peaks AS (
    SELECT terminal_key, day, max(calls) AS calls, arg_max(moment, (calls, -epoch_us(moment))) AS moment FROM counted GROUP BY ALL
)
SELECT t.terminal_key, days.day, coalesce(p.calls, 0) AS peak_calls, p.moment AS peak_from,
       coalesce(p.calls, 0) > t.berths AS over_berths
FROM dim_terminal t CROSS JOIN days LEFT JOIN peaks p ON p.terminal_key = t.terminal_key AND p.day = days.day
