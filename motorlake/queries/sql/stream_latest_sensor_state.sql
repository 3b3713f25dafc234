-- uses: stream_landing
SELECT device_id, pid, event_ms, value, if(alarm_class BETWEEN 0 AND 4, alarm_class, NULL) AS alarm_class, msg_time
FROM stream_landing
WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND pid IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, pid ORDER BY event_ms DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
