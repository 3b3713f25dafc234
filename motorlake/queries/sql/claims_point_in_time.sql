SELECT claim_id, c.policy_id, claim_date, claim_amount, version_no, effective_start, car_type, bluebook
FROM (SELECT DISTINCT * FROM claim_feed) AS c
LEFT JOIN vehicle_history AS v ON v.policy_id = c.policy_id AND epoch_us(effective_start) <= epoch_us(claim_date)
    AND (effective_end IS NULL OR epoch_us(effective_end) > epoch_us(claim_date))
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY effective_start DESC, version_no DESC, bluebook DESC NULLS LAST, car_type NULLS LAST
) = 1
