WITH parsed AS (
    SELECT *, try_cast(try(decode(body)) AS JSON) AS json FROM telemetry_messages
)
SELECT json ->> '$.device_id' AS device_id,
    if(json_type(json, '$.timestamp') IN ('BIGINT', 'UBIGINT'), try_cast(json ->> '$.timestamp' AS BIGINT), NULL)
        AS event_ms,
    json ->> '$.PID' AS pid,
    if(json_type(json, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(json ->> '$.value' AS DOUBLE), NULL)
        AS value,
    if(json_type(json, '$.alarm_class') IN ('BIGINT', 'UBIGINT'), try_cast(json ->> '$.alarm_class' AS INT), NULL)
        AS alarm_class,
    msg_time, msg_offset, msg_partition,
    coalesce(octet_length(body), 0)::INT AS body_bytes,
    coalesce(json_type(json) = 'OBJECT', false) AS is_object
FROM parsed
