-- Delay rate per carrier and month, and over that month and the two before it, counted from the calls.
WITH months AS (
    SELECT carrier_key, year, month, year * 12 + month AS m, count(*) AS calls,
           count(*) FILTER (WHERE is_delayed = 1) AS delayed_calls
    FROM fact_port_calls GROUP BY ALL
)
SELECT a.carrier_key, k.carrier_name, a.year, a.month, a.calls, a.delayed_calls,
       CAST((2000 * a.delayed_calls + a.calls) // (2 * a.calls) AS DECIMAL(9, 1)) / 10 AS delay_rate_pct,
       CAST((2000 * sum(b.delayed_calls) + sum(b.calls)) // (2 * sum(b.calls)) AS DECIMAL(9, 1)) / 10 AS rolling_delay_rate_pct
FROM months a JOIN dim_carrier k USING (carrier_key)
JOIN months b ON b.carrier_key = a.carrier_key AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY ALL
