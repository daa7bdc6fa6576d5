-- Means are rounded half away from zero on integers: hundredths of hours over a count.
WITH listed AS (SELECT port_call_id, derived_waiting, derived_at_berth, derived_turnaround FROM {call_duration_reconcile}),
judged AS (
    SELECT c.*, l.*, l.port_call_id IS NOT NULL AND least(derived_waiting, derived_at_berth, derived_turnaround) >= 0
                     AND greatest(derived_waiting, derived_at_berth, derived_turnaround) <= 999999.99 AS corrected
    FROM fact_port_calls c LEFT JOIN listed l ON l.port_call_id = c.port_call_id
), hours AS (
    SELECT port_key, year, month, corrected,
           unnest([1, 2, 3]) AS part,
           unnest([berth_waiting_hours, at_berth_hours, turnaround_hours]) AS old,
           unnest([derived_waiting, derived_at_berth, derived_turnaround]) AS derived
    FROM judged
), sums AS (
    SELECT port_key, year, month, part, count(*) FILTER (corrected) AS corrected_calls,
           CAST(sum(old * 100) AS BIGINT) AS old_sum, count(old) AS old_n,
           CAST(sum(CASE WHEN corrected THEN derived ELSE old END * 100) AS BIGINT) AS new_sum,
           count(CASE WHEN corrected THEN derived ELSE old END) AS new_n
    FROM hours GROUP BY port_key, year, month, part
), means AS (
    SELECT port_key, year, month, part, corrected_calls,
           coalesce(sign(old_sum) * ((2 * abs(old_sum) + old_n) // (2 * nullif(old_n, 0))), 0) * 0.01 AS old_mean,
           coalesce(sign(new_sum) * ((2 * abs(new_sum) + new_n) // (2 * nullif(new_n, 0))), 0) * 0.01 AS new_mean
    FROM sums WHERE corrected_calls > 0 AND year BETWEEN 2022 AND 2024
)
SELECT port_key, year, month, max(corrected_calls) AS corrected_calls,
       max(old_mean) FILTER (part = 1) AS old_avg_waiting_hours, max(new_mean) FILTER (part = 1) AS new_avg_waiting_hours,
       max(old_mean) FILTER (part = 2) AS old_avg_berth_hours, max(new_mean) FILTER (part = 2) AS new_avg_berth_hours,
       max(old_mean) FILTER (part = 3) AS old_avg_turnaround_hours, max(new_mean) FILTER (part = 3) AS new_avg_turnaround_hours
FROM means SEMI JOIN dim_port USING (port_key)
GROUP BY port_key, year, month
