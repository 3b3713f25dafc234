-- uses: stream_landing, stream_silver_refresh
SELECT landed.pid, landed_rows AS first_rows, landed_rows AS replay_rows, silver_rows, outlier_rows
FROM (SELECT pid, count(*) AS landed_rows FROM stream_landing GROUP BY pid) AS landed
JOIN (
    SELECT pid, count(*) AS silver_rows, count(*) FILTER (value_outlier) AS outlier_rows
    FROM stream_silver_refresh
    GROUP BY pid
) AS silver ON landed.pid IS NOT DISTINCT FROM silver.pid
