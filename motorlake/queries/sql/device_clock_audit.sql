WITH times AS (
    SELECT deviceid AS device_id, timemili,
        CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}')
            THEN epoch(try_strptime(timestamp_text[1:19], '%Y-%m-%d %H:%M:%S')) END AS text_time,
        (text_time - floor(timemili / 1000))::BIGINT AS shift
    FROM raw_telemetry
), counted AS (
    SELECT *, count(shift) OVER (PARTITION BY device_id, shift) AS frequency FROM times
)
SELECT device_id, count(*) AS reports, count(text_time) FILTER (timemili IS NULL) AS recovered,
    count(*) FILTER (timemili IS NULL AND text_time IS NULL) AS untimed, count(shift) AS compared,
    count(*) FILTER (shift <> 0) AS disagreeing, first(shift ORDER BY frequency DESC, shift) AS usual_shift_seconds
FROM counted
GROUP BY device_id
