-- uses: stream_landing
WITH messages AS (
    SELECT msg_partition, msg_offset, msg_time, floor(epoch_us(msg_time) / 1000)::BIGINT - event_ms AS lag_ms,
        count(*) AS copies
    FROM stream_landing
    GROUP BY ALL
)
SELECT to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS arrival_hour,
    sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (lag_ms IS NULL) AS untimed,
    count(*) FILTER (lag_ms < 0) AS early,
    count(*) FILTER (lag_ms BETWEEN 0 AND 60000) AS within_minute,
    count(*) FILTER (lag_ms BETWEEN 60001 AND 3600000) AS within_hour,
    count(*) FILTER (lag_ms > 3600000) AS later,
    max(lag_ms) AS max_lag_ms
FROM messages
GROUP BY ALL
