SELECT policy_id, person_id, claim_id, claim_date, claim_amount, claim_type,
    EXISTS (FROM vehicle_history AS v WHERE v.is_current AND v.policy_id = c.policy_id AND v.person_id = c.person_id)
        AS matched
FROM claim_feed AS c
