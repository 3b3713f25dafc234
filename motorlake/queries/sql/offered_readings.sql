WITH timed AS (
    SELECT *, coalesce(timemili, CASE
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}')
        THEN epoch_ms(try_strptime(timestamp_text[1:19], '%Y-%m-%d %H:%M:%S')) END) AS event_ms
    FROM raw_telemetry
), pieces AS (
    SELECT *, variable_name AS pid, value_text AS piece FROM timed WHERE variable_name IS DISTINCT FROM 'POSITION'
    UNION ALL
    SELECT timed.*, pid, string_split(value_text, ',')[part]
    FROM timed, (VALUES (1, 'POSITION_LAT'), (2, 'POSITION_LON'), (3, 'POSITION_ALT')) AS parts(part, pid)
    WHERE variable_name = 'POSITION'
)
SELECT deviceid AS device_id, event_ms, pid,
    try_cast(regexp_extract(piece, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))\s*$', 1) AS DOUBLE)
        AS value,
    alarmclass AS alarm_class
FROM pieces
