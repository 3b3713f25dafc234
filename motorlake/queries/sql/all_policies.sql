-- uses: accepted_extracts
-- The cleaned rows of raw_policies, with a null extract_ts, and of all accepted extract rows.
WITH raw AS (
    SELECT *, NULL::TIMESTAMPTZ AS extract_ts FROM raw_policies
    UNION ALL BY NAME
    SELECT * FROM accepted_extracts
), parsed AS (
    SELECT *,
        list_transform([income, home_val, bluebook, oldclaim, clm_amt], lambda money: try_cast(regexp_extract(
            translate(money, '$,', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS dollars,
        CASE WHEN regexp_full_match(birth, '\d\d[A-Za-z]{3}\d\d')
            THEN try_strptime(birth[1:5] || '20' || birth[6:7], '%d%b%Y')::DATE END AS born
    FROM raw
)
SELECT * EXCLUDE (dollars, born) REPLACE (
        coalesce(age, 45)::DOUBLE AS age,
        coalesce(yoj, 11)::DOUBLE AS yoj,
        coalesce(dollars[1], 53758) AS income,
        coalesce(dollars[2], 160485) AS home_val,
        dollars[3] AS bluebook,
        dollars[4] AS oldclaim,
        dollars[5] AS clm_amt,
        if(car_age >= 0, car_age, 8)::DOUBLE AS car_age,
        regexp_replace(mstatus, '^z_', '') AS mstatus,
        regexp_replace(gender, '^z_', '') AS gender,
        regexp_replace(education, '^z_', '') AS education,
        coalesce(regexp_replace(occupation, '^z_', ''), 'Unknown') AS occupation,
        regexp_replace(car_type, '^z_', '') AS car_type,
        regexp_replace(urbanicity, '^z_', '') AS urbanicity,
        array_to_string(list_transform(string_split(red_car, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
            AS red_car
    ),
    if(born > DATE '2024-02-01', (born - INTERVAL 100 YEAR)::DATE, born) AS birth_date,
    age IS NULL AS age_imputed,
    yoj IS NULL AS yoj_imputed,
    dollars[1] IS NULL AS income_imputed,
    dollars[2] IS NULL AS home_val_imputed,
    coalesce(car_age < 0, true) AS car_age_imputed
FROM parsed
