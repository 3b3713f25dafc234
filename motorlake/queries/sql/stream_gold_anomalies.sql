-- uses: stream_silver_refresh
SELECT device_id, event_ms, DATE '1970-01-01' + floor(event_ms / 86400000)::INT AS event_date, pid, value,
    alarm_class, value_outlier, if(alarm_class >= 3, true, value_outlier) AS is_anomaly
FROM stream_silver_refresh
