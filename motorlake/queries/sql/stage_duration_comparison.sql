WITH durations AS (
    SELECT platform, layer, round((epoch_us(end_ts) - epoch_us(start_ts)) / 10000) / 100 AS seconds
    FROM (SELECT DISTINCT * FROM stage_runs WHERE end_ts >= start_ts)
), stages AS (
    SELECT platform, layer, count(*) AS runs, avg(seconds) AS mean_seconds,
        (list(seconds ORDER BY seconds))[(count(*) + 1) // 2] AS median_seconds,
        (list(seconds ORDER BY seconds))[(95 * count(*) + 99) // 100] AS p95_seconds
    FROM durations
    GROUP BY platform, layer
)
SELECT *, (rank() OVER (PARTITION BY layer ORDER BY median_seconds))::INT AS speed_rank FROM stages
