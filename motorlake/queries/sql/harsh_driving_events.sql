-- uses: timed_readings
WITH speeds AS (
    SELECT device_id, event_ms, max(value) AS speed
    FROM timed_readings
    WHERE pid = 'VEHICLE_SPEED' AND NOT value_outlier
    GROUP BY ALL
)
SELECT device_id, event_ms, event_ms - lag(event_ms) OVER in_time AS gap_ms, lag(speed) OVER in_time AS speed_before,
    speed AS speed_after, if(speed < lag(speed) OVER in_time, 'braking', 'acceleration') AS kind
FROM speeds
WINDOW in_time AS (PARTITION BY device_id ORDER BY event_ms)
QUALIFY gap_ms <= 5000 AND 100 * abs(speed_after - speed_before) >= gap_ms
