-- uses: stream_distinct_readings
SELECT pid, floor(event_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS readings,
    count(*) FILTER (alarm_class IN (3, 4)) AS high_alarms,
    count(*) FILTER (alarm_class IS NULL OR alarm_class NOT BETWEEN 0 AND 4) AS unclassed, max(value) AS max_value
FROM stream_distinct_readings
GROUP BY ALL
