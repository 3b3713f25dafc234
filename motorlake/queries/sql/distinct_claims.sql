-- Each claim once, with its amount where that is finite, also in cents.
SELECT DISTINCT *, if(isfinite(claim_amount), claim_amount, NULL) AS amount, round(amount * 100)::BIGINT AS cents
FROM claim_feed
