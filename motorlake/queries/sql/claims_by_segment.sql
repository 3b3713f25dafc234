-- uses: silver_policies, dim_policyholder_first_load, distinct_claims
SELECT ['segment', 'area', NULL, 'total'][grouping(h.urbanicity, car_type) + 1] AS grain, h.urbanicity, car_type,
    count(DISTINCT p.policy_id) AS policies, count(claim_id) AS claims, coalesce(sum(amount), 0) AS claim_total,
    claims / nullif(policies, 0) AS claims_per_policy, claim_total / nullif(policies, 0) AS cost_per_policy
FROM silver_policies AS p
LEFT JOIN dim_policyholder_first_load AS h ON h.person_id = p.person_id
LEFT JOIN distinct_claims AS c ON c.policy_id = p.policy_id
GROUP BY ROLLUP (h.urbanicity, car_type)
