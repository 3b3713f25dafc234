-- uses: silver_readings, stream_silver_refresh
SELECT source, alarm_class, count(*) AS readings, count(DISTINCT [device_id]) AS devices, count(DISTINCT [pid]) AS pids,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (SELECT 'batch' AS source, * FROM silver_readings UNION ALL SELECT 'live', * FROM stream_silver_refresh)
GROUP BY source, alarm_class
