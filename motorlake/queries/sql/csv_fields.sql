-- The lines of both CSV sets that are no headers, split into fields, with the reason to reject them if there is one.
-- Cut at its quotes, a line's pieces lie outside and inside quotes by turns.
-- An empty piece between two inside ones is a doubled quote.
WITH lines AS (
    SELECT 'policy_csv' AS source, *, 27 AS width, [1] AS bigints, [2, 4, 5, 6, 14, 17, 21, 23, 25, 26] AS ints
    FROM policy_csv
    UNION ALL
    SELECT 'telemetry_csv', *, 6, [2], [6] FROM telemetry_csv
), records AS (
    SELECT *, string_split(line_text, '"') AS pieces
    FROM lines
    QUALIFY NOT bool_or(line_no = 1) OVER (PARTITION BY source, file_name, line_text)
), split AS (
    SELECT *, list_transform(string_split(array_to_string(list_transform(pieces, lambda piece, place: CASE
        WHEN place % 2 = 0 THEN piece
        WHEN piece = '' AND place BETWEEN 2 AND len(pieces) - 1 THEN '"'
        ELSE replace(piece, ',', chr(10)) END), ''), chr(10)), lambda field: nullif(field, '')) AS fields
    FROM records
)
SELECT source, file_name, line_no, line_text, fields,
    CASE WHEN len(fields) <> width THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda field, place: field IS NOT NULL
            AND list_contains(ints || bigints, place)
            AND (NOT regexp_full_match(field, '[+-]?\d+')
                OR if(place IN ints, try_cast(field AS INT), try_cast(field AS BIGINT)) IS NULL))) THEN 'bad_integer'
    END AS reason
FROM split
