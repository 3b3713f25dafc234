-- uses: stream_distinct_readings
SELECT a.*, count(s.value) AS speed_readings, min(s.value) AS min_speed, max(s.value) AS max_speed
FROM stream_distinct_readings AS a
LEFT JOIN stream_distinct_readings AS s
    ON s.device_id = a.device_id AND s.pid = 'VEHICLE_SPEED' AND s.event_ms BETWEEN a.event_ms - 60000 AND a.event_ms
WHERE a.alarm_class IN (3, 4)
GROUP BY ALL
