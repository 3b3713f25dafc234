-- uses: csv_fields
WITH fields AS (
    SELECT source, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM csv_fields
    WHERE reason IS DISTINCT FROM 'field_count'
), kinds AS (
    SELECT source, field_no,
        CASE WHEN field IS NULL THEN 'empty'
            WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
            ELSE 'text'
        END AS kind
    FROM fields
    UNION ALL SELECT 'policy_csv', unnest(generate_series(1, 27)), NULL
    UNION ALL SELECT 'telemetry_csv', unnest(generate_series(1, 6)), NULL
)
SELECT source, field_no::INT AS field_no,
    count(*) FILTER (kind = 'empty') AS empty_values, count(*) FILTER (kind = 'int') AS int_values,
    count(*) FILTER (kind = 'bigint') AS bigint_values, count(*) FILTER (kind = 'double') AS double_values,
    count(*) FILTER (kind = 'text') AS text_values,
    CASE WHEN text_values > 0 OR int_values + bigint_values + double_values = 0 THEN 'string'
        WHEN double_values > 0 THEN 'double'
        WHEN bigint_values > 0 THEN 'bigint'
        ELSE 'int'
    END AS inferred_type
FROM kinds
GROUP BY source, field_no
