-- uses: bronze_readings
SELECT * FROM bronze_readings WHERE isfinite(value)
