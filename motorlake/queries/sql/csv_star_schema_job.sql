-- uses: keyless_csv_policies
SELECT count(*) AS policies, count(*) FILTER (starts_with(mstatus, 'z_z_')) AS prefix_left,
    if(count(income) = 0 OR count(age) = 0, count(*), 0) AS nulls_left, count(*) - count(income) AS income_imputed,
    count(DISTINCT person_id) AS people, count(*) AS vehicles,
    coalesce(sum(if(clm_freq > 0, clm_freq, 0) + if(claim_flag = 1, 1, 0)), 0)::BIGINT AS claims,
    0::BIGINT AS unmatched_claims
FROM keyless_csv_policies
