-- uses: stream_gold_anomalies
SELECT device_id, count(*) AS total_events, sum(is_anomaly::INT)::BIGINT AS anomaly_count,
    round(10000 * sum(is_anomaly::INT) / count(is_anomaly)) / 10000 AS anomaly_rate,
    max(coalesce(alarm_class, 0)) AS max_alarm_class, max(event_ms) AS last_event_ms
FROM stream_gold_anomalies
GROUP BY device_id
