-- uses: decoded_messages
SELECT DISTINCT msg_partition, msg_offset, msg_time,
    CASE WHEN body_bytes = 0 THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN device_id IS NULL THEN 'no_device'
        WHEN event_ms IS NULL THEN 'no_time'
        WHEN pid IS NULL THEN 'no_pid'
        WHEN value IS NULL THEN 'no_value'
    END AS reason,
    body_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
