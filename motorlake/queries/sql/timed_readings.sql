-- uses: silver_readings
-- The silver readings with a device and a time, flagged as anomalous or not.
SELECT *, value_outlier OR coalesce(alarm_class, 0) >= 3 AS anomalous
FROM silver_readings
WHERE device_id IS NOT NULL AND event_ms IS NOT NULL
