-- uses: stream_landing
SELECT DISTINCT device_id, event_ms, pid, value, alarm_class
FROM stream_landing
WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND pid IS NOT NULL AND isfinite(value)
