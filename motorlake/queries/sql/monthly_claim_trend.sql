-- uses: distinct_claims
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(claim_date)), max(claim_date), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM distinct_claims
), months AS (
    SELECT month_start, count(claim_id) AS claims, coalesce(sum(amount), 0) AS claim_total
    FROM calendar
    LEFT JOIN distinct_claims ON date_trunc('month', claim_date) = month_start
    GROUP BY month_start
)
SELECT *, sum(claim_total) OVER (ORDER BY month_start ROWS 11 PRECEDING) AS year_total,
    lag(claims, 12) OVER (ORDER BY month_start) AS claims_year_before
FROM months
