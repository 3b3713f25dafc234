-- uses: csv_fields
WITH pieces AS (
    SELECT fields[1] AS device_id, try_cast(fields[2] AS BIGINT) AS event_ms,
        unnest(if(fields[4] = 'POSITION', ['POSITION_LAT', 'POSITION_LON', 'POSITION_ALT'], [fields[4]])) AS pid,
        unnest(if(fields[4] = 'POSITION', string_split(fields[5], ','), [fields[5]])) AS piece,
        try_cast(fields[6] AS INT) AS alarm_class
    FROM csv_fields
    WHERE source = 'telemetry_csv' AND reason IS NULL
)
SELECT device_id, event_ms, pid,
    try_cast(regexp_extract(piece, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))\s*$', 1) AS DOUBLE)
        AS value,
    alarm_class
FROM pieces
WHERE pid <> 'PIDNameNotAvailable' AND value IS NOT NULL
