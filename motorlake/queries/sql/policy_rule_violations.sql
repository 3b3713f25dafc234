-- uses: bronze_policies, silver_policies
WITH checked AS (
    SELECT policy_id, unnest([
        if(b.person_id IS NULL, 'no_person', NULL),
        if(b.claim_flag IS NULL OR b.claim_flag NOT IN (0, 1), 'bad_claim_flag', NULL),
        if(b.claim_flag = 1 AND coalesce(b.clm_amt, 0) <= 0, 'flag_without_amount', NULL),
        if(b.claim_flag = 0 AND b.clm_amt > 0, 'amount_without_flag', NULL),
        if(b.clm_freq IS NULL OR b.clm_freq < 0, 'bad_claim_count', NULL),
        if(b.clm_freq = 0 AND b.oldclaim <> 0, 'total_without_count', NULL),
        if(b.clm_freq > 0 AND coalesce(b.oldclaim, 0) <= 0, 'count_without_total', NULL),
        if(b.car_age < 0, 'negative_car_age', NULL),
        if(r.income IS NOT NULL AND b.income IS NULL OR r.home_val IS NOT NULL AND b.home_val IS NULL
            OR r.bluebook IS NOT NULL AND b.bluebook IS NULL OR r.oldclaim IS NOT NULL AND b.oldclaim IS NULL
            OR r.clm_amt IS NOT NULL AND b.clm_amt IS NULL, 'unreadable_money', NULL),
        if(r.birth IS NOT NULL AND s.birth_date IS NULL, 'unreadable_birth', NULL)
    ]) AS rule_name
    FROM raw_policies AS r
    JOIN bronze_policies AS b USING (policy_id)
    JOIN silver_policies AS s USING (policy_id)
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
