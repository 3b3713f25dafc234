-- uses: stream_distinct_readings
SELECT pid, count(*) AS readings, avg(value) AS mean_val, coalesce(stddev_samp(value), 0.01) AS std_val,
    min(value) AS min_val, max(value) AS max_val
FROM stream_distinct_readings
GROUP BY pid
