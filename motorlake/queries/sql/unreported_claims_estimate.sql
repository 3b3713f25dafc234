-- uses: distinct_claims
WITH used AS (
    SELECT date_diff('month', claim_date, DATE '2024-01-01') AS age, date_diff('month', claim_date, received) AS lag,
        if(amount > 0, amount, 0) AS cost
    FROM distinct_claims
    JOIN (SELECT DISTINCT claim_id, make_timestamp(epoch_us(received_ts))::DATE AS received FROM claim_intake)
        USING (claim_id)
    WHERE received BETWEEN claim_date AND DATE '2024-01-31'
), factors AS (
    SELECT k,
        coalesce((SELECT count(*) FILTER (lag <= k + 1) / nullif(count(*) FILTER (lag <= k), 0)
            FROM used WHERE age > k), 1) AS by_count,
        coalesce((SELECT sum(cost) FILTER (lag <= k + 1) / nullif(sum(cost) FILTER (lag <= k), 0)
            FROM used WHERE age > k), 1) AS by_cost
    FROM (SELECT unnest(range(max(age) + 1)) AS k FROM used)
)
SELECT (DATE '2024-01-01' - to_months(own.k::INT))::DATE AS month_start,
    (SELECT count(*) FROM used WHERE age = own.k) AS reported_claims,
    (SELECT coalesce(sum(cost), 0) FROM used WHERE age = own.k) AS reported_total,
    (SELECT count(*) FROM used WHERE age = own.k)
        * (SELECT product(by_count) FROM factors WHERE k >= own.k) AS expected_claims,
    (SELECT coalesce(sum(cost), 0) FROM used WHERE age = own.k)
        * (SELECT product(by_cost) FROM factors WHERE k >= own.k) AS expected_total
FROM factors AS own
