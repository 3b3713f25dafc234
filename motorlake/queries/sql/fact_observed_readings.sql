-- uses: silver_readings
SELECT * EXCLUDE (value_outlier), DATE '1970-01-01' + floor(event_ms / 86400000)::INT AS event_date
FROM silver_readings
