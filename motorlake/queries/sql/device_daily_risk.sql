-- uses: timed_readings
WITH days AS (
    SELECT device_id, DATE '1970-01-01' + floor(event_ms / 86400000)::INT AS event_date, count(*) AS readings,
        count(*) FILTER (anomalous) AS anomalies
    FROM timed_readings
    GROUP BY ALL
)
SELECT d.*, sum(w.readings)::BIGINT AS week_readings, sum(w.anomalies)::BIGINT AS week_anomalies,
    sum(w.anomalies) / sum(w.readings) AS week_rate
FROM days AS d
JOIN days AS w ON w.device_id = d.device_id AND w.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
