SELECT msg_partition, lag(msg_offset) OVER rising + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER rising - 1 AS missing_messages,
    lag(msg_time) OVER rising AS time_before, msg_time AS time_after
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM telemetry_messages)
WINDOW rising AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
