-- uses: timed_readings
SELECT device_id, event_ms, max(value) FILTER (pid = 'POSITION_LAT') AS lat,
    max(value) FILTER (pid = 'POSITION_LON') AS lon
FROM timed_readings
WHERE NOT value_outlier
GROUP BY ALL
HAVING lat IS NOT NULL AND lon IS NOT NULL
