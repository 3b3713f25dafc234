-- uses: silver_policies
SELECT person_id, count(*) AS policies,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (policy_id) FROM raw_policies) AS r
        WHERE r.person_id = s.person_id) AS distinct_policies,
    count(DISTINCT (gender, education, occupation, income, home_val, mstatus, parent1, homekids, kidsdriv, urbanicity,
        yoj)) AS person_variants,
    concat_ws(',',
        if(count(DISTINCT [education]) > 1, 'education', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [home_val]) > 1, 'home_val', NULL),
        if(count(DISTINCT [homekids]) > 1, 'homekids', NULL),
        if(count(DISTINCT [income]) > 1, 'income', NULL),
        if(count(DISTINCT [kidsdriv]) > 1, 'kidsdriv', NULL),
        if(count(DISTINCT [mstatus]) > 1, 'mstatus', NULL),
        if(count(DISTINCT [occupation]) > 1, 'occupation', NULL),
        if(count(DISTINCT [parent1]) > 1, 'parent1', NULL),
        if(count(DISTINCT [urbanicity]) > 1, 'urbanicity', NULL),
        if(count(DISTINCT [yoj]) > 1, 'yoj', NULL)) AS differing_columns
FROM silver_policies AS s
WHERE person_id IS NOT NULL
GROUP BY person_id
HAVING count(*) >= 2
