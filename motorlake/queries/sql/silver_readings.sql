-- uses: bronze_readings
SELECT * REPLACE (if(alarm_class BETWEEN 0 AND 4, alarm_class, NULL) AS alarm_class),
    CASE WHEN bool_or(isinf(value)) OVER channel THEN true
        WHEN min(value) OVER channel = max(value) OVER channel THEN false
        ELSE abs(value - avg(value) OVER channel) > 4 * stddev_samp(if(isfinite(value), value, NULL)) OVER channel
    END AS value_outlier
FROM (SELECT DISTINCT * FROM bronze_readings)
WINDOW channel AS (PARTITION BY pid)
