-- uses: stream_distinct_readings
WITH starts AS (
    SELECT device_id, event_ms AS start_ms
    FROM (SELECT DISTINCT device_id, event_ms FROM stream_distinct_readings)
    QUALIFY coalesce(event_ms - lag(event_ms) OVER (PARTITION BY device_id ORDER BY event_ms) > 300000, true)
)
SELECT r.device_id, start_ms, max(event_ms) AS end_ms, count(*) AS readings,
    count(*) FILTER (alarm_class IN (3, 4)) AS high_alarms
FROM stream_distinct_readings AS r
ASOF JOIN starts AS s ON r.device_id = s.device_id AND event_ms >= start_ms
GROUP BY ALL
