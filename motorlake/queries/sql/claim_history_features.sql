-- uses: distinct_claims
SELECT c.claim_id,
    if(c.person_id IS NOT NULL AND c.claim_date IS NOT NULL, count(e.claim_id), NULL) AS prior_claims,
    if(prior_claims IS NOT NULL, count(*) FILTER (c.claim_date - e.claim_date <= 365), NULL) AS prior_year_claims,
    (c.claim_date - max(e.claim_date))::INT AS days_since_last,
    EXISTS (
        FROM distinct_claims AS d
        WHERE d.claim_id < c.claim_id AND d.policy_id = c.policy_id AND d.claim_date = c.claim_date
            AND d.claim_amount = c.claim_amount
    ) AS possible_double
FROM distinct_claims AS c
LEFT JOIN distinct_claims AS e ON e.person_id = c.person_id AND e.claim_date < c.claim_date
GROUP BY c.claim_id, c.person_id, c.policy_id, c.claim_date, c.claim_amount
