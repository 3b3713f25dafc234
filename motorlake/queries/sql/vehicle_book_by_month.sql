WITH months AS (
    SELECT (DATE '2019-03-01' + to_months(step::INT))::DATE AS month_start FROM range(60) AS steps(step)
), insured AS (
    SELECT month_start, car_type, bluebook
    FROM months
    JOIN vehicle_history ON epoch_us(effective_start) <= epoch_us(month_start)
        AND (effective_end IS NULL OR epoch_us(effective_end) > epoch_us(month_start))
    QUALIFY row_number() OVER (
        PARTITION BY month_start, policy_id
        ORDER BY effective_start DESC, version_no DESC, bluebook DESC NULLS LAST, car_type NULLS LAST
    ) = 1
)
SELECT month_start, car_type, count(*) AS policies,
    coalesce(sum(bluebook) FILTER (isfinite(bluebook)), 0) AS insured_value
FROM insured
GROUP BY ALL
