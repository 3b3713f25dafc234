-- uses: bronze_policies, distinct_claims, claim_history_features, stream_claim_screening
WITH judged AS (
    SELECT claim_id, c.policy_id, c.person_id,
        list_filter([
            {'name': 'possible_double', 'points': 40, 'fires': possible_double},
            {'name': 'unknown_policy', 'points': 35, 'fires': unknown_policy},
            {'name': 'other_person', 'points': 30, 'fires': other_person},
            {'name': 'above_value', 'points': 25, 'fires': above_value},
            {'name': 'bad_amount', 'points': 15, 'fires': bad_amount},
            {'name': 'rapid_repeat', 'points': 15, 'fires': days_since_last * coalesce(held, 1) <= 14},
            {'name': 'frequent_claimant', 'points': 10, 'fires': prior_year_claims >= 3 * coalesce(held, 1)},
            {'name': 'licence_revoked', 'points': 5, 'fires': lower(revoked) = 'yes'},
            {'name': 'even_amount', 'points': 5, 'fires': amount > 0 AND amount % 500 = 0}
        ], lambda signal: signal.fires) AS signals,
        coalesce(list_sum(list_transform(signals, lambda signal: signal.points)), 0)
            + 10 * if(amount > 0 AND bluebook > 0, least(1, amount / bluebook), 0) AS total
    FROM distinct_claims AS c
    JOIN claim_history_features USING (claim_id)
    JOIN stream_claim_screening USING (claim_id)
    LEFT JOIN bronze_policies AS p ON p.policy_id = c.policy_id
    LEFT JOIN (SELECT person_id AS holder, count(*) AS held FROM bronze_policies GROUP BY ALL) ON holder = c.person_id
)
SELECT claim_id, policy_id, person_id, 1 - pow(0.5, total / 30) AS fraud_score, total >= 30 AS needs_review,
    array_to_string(list_transform(signals, lambda signal: signal.name), ',') AS reasons
FROM judged
