-- Rows of every table that applying the command log writes. A name in braces stands for that query's own SQL.
SELECT 'container_state' AS table_name, count(*) AS row_count FROM {container_state}
UNION ALL SELECT 'container_event_log' AS table_name, count(*) AS row_count FROM {container_event_log}
UNION ALL SELECT 'rejected_commands' AS table_name, count(*) AS row_count FROM {rejected_commands}
UNION ALL SELECT 'yard_occupancy' AS table_name, count(*) AS row_count FROM {yard_occupancy}
