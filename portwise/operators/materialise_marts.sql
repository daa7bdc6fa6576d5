-- Rows of every table that the marts job writes. A name in braces stands for that query's own SQL.
SELECT 'mart_port_monthly_throughput' AS table_name, count(*) AS row_count FROM {mart_port_monthly_throughput}
UNION ALL SELECT 'mart_port_throughput' AS table_name, count(*) AS row_count FROM {mart_port_throughput}
UNION ALL SELECT 'mart_terminal_performance' AS table_name, count(*) AS row_count FROM {mart_terminal_performance}
UNION ALL SELECT 'mart_cargo_by_route_and_direction' AS table_name, count(*) AS row_count FROM {mart_cargo_by_route_and_direction}
UNION ALL SELECT 'mart_carrier_market_share' AS table_name, count(*) AS row_count FROM {mart_carrier_market_share}
UNION ALL SELECT 'mart_port_comparison_annual' AS table_name, count(*) AS row_count FROM {mart_port_comparison_annual}
UNION ALL SELECT 'mart_vessel_performance' AS table_name, count(*) AS row_count FROM {mart_vessel_performance}
UNION ALL SELECT 'mart_route_analysis' AS table_name, count(*) AS row_count FROM {mart_route_analysis}
UNION ALL SELECT 'calendar_dim_date' AS table_name, count(*) AS row_count FROM {calendar_dim_date}
UNION ALL SELECT 'stg_port_calls' AS table_name, count(*) AS row_count FROM {stg_port_calls}
UNION ALL SELECT 'stg_cargo_movements' AS table_name, count(*) AS row_count FROM {stg_cargo_movements}
UNION ALL SELECT 'mart_vessel_dwell_analysis' AS table_name, count(*) AS row_count FROM {mart_vessel_dwell_analysis}
