-- uses: bronze_policies, distinct_claims
SELECT p.policy_id, count(claim_id) AS claims, clm_freq AS expected_claims,
    coalesce(sum(cents), 0)::BIGINT AS claimed_cents, round(oldclaim * 100)::BIGINT AS expected_cents,
    claimed_cents - expected_cents AS gap_cents,
    coalesce(claims = clm_freq AND 2 * abs(gap_cents) <= claims, false) AS balanced
FROM bronze_policies AS p
LEFT JOIN distinct_claims AS c ON c.policy_id = p.policy_id AND claim_type = 'historical'
GROUP BY p.policy_id, clm_freq, oldclaim
HAVING claims > 0 OR clm_freq > 0
