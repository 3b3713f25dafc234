-- uses: stream_distinct_readings
SELECT device_id, (floor(event_ms / 300000)::BIGINT - back) * 300000 AS window_start_ms, count(*) AS high_alarms,
    count(DISTINCT pid) AS pids, max(alarm_class) AS max_alarm_class
FROM stream_distinct_readings, range(2) AS windows(back)
WHERE alarm_class IN (3, 4)
GROUP BY ALL
HAVING count(*) >= 3
