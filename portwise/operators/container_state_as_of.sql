-- The container master from the commands received before 1 July 2024, which take the place of the whole log.
WITH yard_commands AS (SELECT * FROM main.yard_commands WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * FROM {container_state}
