-- uses: csv_fields
-- The good policy lines as bronze policies without their new key.
WITH good AS (
    SELECT fields AS f, list_transform(fields, lambda money: try_cast(regexp_extract(
        translate(money, '$,', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS dollars
    FROM csv_fields
    WHERE source = 'policy_csv' AND reason IS NULL
)
SELECT f[1]::BIGINT AS person_id, f[2]::INT AS kidsdriv, f[3] AS birth, f[4]::INT AS age, f[5]::INT AS homekids,
    f[6]::INT AS yoj, dollars[7] AS income, f[8] AS parent1, dollars[9] AS home_val, f[10] AS mstatus,
    f[11] AS gender, f[12] AS education, f[13] AS occupation, f[14]::INT AS travtime, f[15] AS car_use,
    dollars[16] AS bluebook, f[17]::INT AS tif, f[18] AS car_type, f[19] AS red_car, dollars[20] AS oldclaim,
    f[21]::INT AS clm_freq, f[22] AS revoked, f[23]::INT AS mvr_pts, dollars[24] AS clm_amt, f[25]::INT AS car_age,
    f[26]::INT AS claim_flag, f[27] AS urbanicity
FROM good
