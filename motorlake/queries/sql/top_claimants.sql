-- uses: distinct_claims
SELECT person_id, (row_number() OVER (ORDER BY coalesce(sum(cents), 0) DESC, person_id))::INT AS place,
    count(*) AS claims, coalesce(sum(cents), 0)::BIGINT AS claimed_cents, max(claim_date) AS last_claim_date,
    (SELECT count(*) FROM raw_policies AS p WHERE p.person_id = c.person_id) AS policies_held
FROM distinct_claims AS c
WHERE person_id IS NOT NULL
GROUP BY person_id
QUALIFY place <= 100
