-- uses: fact_claims_from_feed
SELECT DISTINCT claim_id, policy_id, person_id,
    CASE WHEN policy_id IS NULL THEN 'no_policy_id'
        WHEN policy_id NOT IN (SELECT policy_id FROM vehicle_history) THEN 'unknown_policy'
        WHEN policy_id NOT IN (SELECT policy_id FROM vehicle_history WHERE is_current) THEN 'no_current_version'
        WHEN person_id IS NULL THEN 'no_person_id'
        ELSE 'other_person'
    END AS reason
FROM fact_claims_from_feed
WHERE NOT matched
