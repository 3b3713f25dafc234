-- uses: timed_readings, position_fixes
WITH starts AS (
    SELECT device_id, event_ms AS start_ms
    FROM (SELECT DISTINCT device_id, event_ms FROM timed_readings)
    QUALIFY coalesce(event_ms - lag(event_ms) OVER (PARTITION BY device_id ORDER BY event_ms) > 300000, true)
), trips AS (
    SELECT r.device_id, start_ms, max(event_ms) AS end_ms, count(*) AS readings,
        count(*) FILTER (anomalous) AS anomalies,
        max(value) FILTER (pid = 'VEHICLE_SPEED' AND NOT value_outlier) AS max_speed
    FROM timed_readings AS r
    ASOF JOIN starts AS s ON r.device_id = s.device_id AND event_ms >= start_ms
    GROUP BY ALL
), steps AS (
    SELECT f.device_id, start_ms,
        pow(sin(radians(lat - lag(lat) OVER trip) / 2), 2) + cos(radians(lat)) * cos(radians(lag(lat) OVER trip))
            * pow(sin(radians(lon - lag(lon) OVER trip) / 2), 2) AS haversine
    FROM position_fixes AS f
    ASOF JOIN starts AS s ON f.device_id = s.device_id AND event_ms >= start_ms
    WINDOW trip AS (PARTITION BY f.device_id, start_ms ORDER BY event_ms)
)
SELECT t.*, count(s.start_ms) AS fixes, coalesce(sum(2 * 6371 * asin(sqrt(haversine))), 0) AS distance_km
FROM trips AS t
LEFT JOIN steps AS s ON s.device_id = t.device_id AND s.start_ms = t.start_ms
GROUP BY ALL
