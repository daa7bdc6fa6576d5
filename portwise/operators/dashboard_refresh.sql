-- Rows of every dashboard dataset. A name in braces stands for that query's own SQL.
SELECT 'kpi_cards' AS dataset, count(*) AS row_count FROM {kpi_cards}
UNION ALL SELECT 'annual_teu_by_port' AS dataset, count(*) AS row_count FROM {annual_teu_by_port}
UNION ALL SELECT 'monthly_teu_trend' AS dataset, count(*) AS row_count FROM {monthly_teu_trend}
UNION ALL SELECT 'capacity_gauge' AS dataset, count(*) AS row_count FROM {capacity_gauge}
UNION ALL SELECT 'delay_heatmap' AS dataset, count(*) AS row_count FROM {delay_heatmap}
UNION ALL SELECT 'teu_by_direction' AS dataset, count(*) AS row_count FROM {teu_by_direction}
UNION ALL SELECT 'top_routes_by_teu' AS dataset, count(*) AS row_count FROM {top_routes_by_teu}
UNION ALL SELECT 'cargo_mix' AS dataset, count(*) AS row_count FROM {cargo_mix}
UNION ALL SELECT 'value_vs_weight' AS dataset, count(*) AS row_count FROM {value_vs_weight}
UNION ALL SELECT 'hazardous_trend' AS dataset, count(*) AS row_count FROM {hazardous_trend}
UNION ALL SELECT 'latest_year_share' AS dataset, count(*) AS row_count FROM {latest_year_share}
UNION ALL SELECT 'alliance_share' AS dataset, count(*) AS row_count FROM {alliance_share}
UNION ALL SELECT 'carrier_dwell' AS dataset, count(*) AS row_count FROM {carrier_dwell}
UNION ALL SELECT 'carrier_delay_rate' AS dataset, count(*) AS row_count FROM {carrier_delay_rate}
UNION ALL SELECT 'carrier_share_trend' AS dataset, count(*) AS row_count FROM {carrier_share_trend}
UNION ALL SELECT 'size_class_teu' AS dataset, count(*) AS row_count FROM {size_class_teu}
UNION ALL SELECT 'slowest_calls' AS dataset, count(*) AS row_count FROM {slowest_calls}
