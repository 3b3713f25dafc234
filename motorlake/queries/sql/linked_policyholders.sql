WITH RECURSIVE touches AS (
    SELECT person_id, policy_id
    FROM (SELECT person_id, policy_id FROM raw_policies UNION SELECT person_id, policy_id FROM claim_feed)
    WHERE person_id IS NOT NULL AND policy_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.person_id AS near, b.person_id AS far
    FROM touches AS a
    JOIN touches AS b ON a.policy_id = b.policy_id AND a.person_id <> b.person_id
), reached(origin, person_id) AS (
    SELECT near, near FROM links GROUP BY near HAVING near < min(far)
    UNION
    SELECT origin, far FROM reached JOIN links ON near = person_id AND far > origin
), members AS (
    SELECT person_id, min(origin) AS group_id FROM reached GROUP BY person_id
), sizes AS (
    SELECT group_id, count(DISTINCT person_id) AS group_people, count(DISTINCT policy_id) AS group_policies
    FROM members
    JOIN touches USING (person_id)
    GROUP BY group_id
)
SELECT person_id, group_id, group_people, group_policies FROM members JOIN sizes USING (group_id)
