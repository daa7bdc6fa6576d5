WITH yard AS (
    SELECT * FROM {container_state} WHERE current_block IS NOT NULL AND status NOT IN ('departed', 'loaded')
)
SELECT c.container_number, c.terminal_key,
       c.current_block || ':' || c.current_row || ':' || c.current_bay || ':' || c.current_tier AS position,
       count(*) FILTER (o.current_tier > c.current_tier) AS containers_above,
       count(*) FILTER (o.current_tier = c.current_tier) - 1 AS same_slot,
       c.current_tier - 1 - count(DISTINCT o.current_tier) FILTER (o.current_tier < c.current_tier) AS empty_below
FROM yard c JOIN yard o USING (terminal_key, current_block, current_row, current_bay)
GROUP BY c.container_number, c.terminal_key, c.current_block, c.current_row, c.current_bay, c.current_tier
