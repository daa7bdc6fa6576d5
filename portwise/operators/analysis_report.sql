-- Rows of the seven business query results. A name in braces stands for that query's own SQL.
SELECT 'annual_throughput' AS query_name, count(*) AS row_count FROM {annual_throughput}
UNION ALL SELECT 'terminal_efficiency_rank' AS query_name, count(*) AS row_count FROM {terminal_efficiency_rank}
UNION ALL SELECT 'dwell_by_size_and_alliance' AS query_name, count(*) AS row_count FROM {dwell_by_size_and_alliance}
UNION ALL SELECT 'top_congested_routes' AS query_name, count(*) AS row_count FROM {top_congested_routes}
UNION ALL SELECT 'seasonality_index' AS query_name, count(*) AS row_count FROM {seasonality_index}
UNION ALL SELECT 'carrier_share_for_year' AS query_name, count(*) AS row_count FROM {carrier_share_for_year}
UNION ALL SELECT 'trade_balance' AS query_name, count(*) AS row_count FROM {trade_balance}
