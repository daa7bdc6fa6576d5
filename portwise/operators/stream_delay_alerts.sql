SELECT port_call_id, port_name, terminal_name, vessel_name, carrier_name, departure_datetime, turnaround_hours, delay_hours
FROM fact_port_calls c
LEFT JOIN dim_port USING (port_key)
LEFT JOIN dim_terminal t ON t.terminal_key = c.terminal_key
LEFT JOIN dim_vessel v ON v.vessel_key = c.vessel_key
LEFT JOIN dim_carrier r ON r.carrier_key = c.carrier_key
WHERE is_delayed = 1 AND turnaround_hours >= 72
