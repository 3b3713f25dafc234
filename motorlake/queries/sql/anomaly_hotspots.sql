-- uses: timed_readings, position_fixes
SELECT floor(lat * 10)::BIGINT AS lat_cell, floor(lon * 10)::BIGINT AS lon_cell, count(*) AS readings,
    count(*) FILTER (anomalous) AS anomalies, count(DISTINCT r.device_id) AS devices,
    count(*) FILTER (anomalous) / count(*) AS anomaly_rate
FROM timed_readings AS r
ASOF JOIN position_fixes AS f ON r.device_id = f.device_id AND r.event_ms >= f.event_ms
WHERE r.event_ms - f.event_ms <= 300000
GROUP BY ALL
