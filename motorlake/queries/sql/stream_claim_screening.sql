-- uses: bronze_policies, distinct_claims
SELECT claim_id, c.policy_id, p.policy_id IS NULL AS unknown_policy,
    coalesce(c.person_id <> p.person_id, false) AS other_person, coalesce(amount <= 0, true) AS bad_amount,
    coalesce(amount > 0 AND amount > bluebook, false) AS above_value,
    unknown_policy OR other_person OR bad_amount OR above_value AS needs_review
FROM distinct_claims AS c
LEFT JOIN bronze_policies AS p ON p.policy_id = c.policy_id
