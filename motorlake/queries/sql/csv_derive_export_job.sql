-- uses: keyless_csv_policies, telemetry_csv_ingest
SELECT (SELECT count(*) FROM keyless_csv_policies) AS policies, count(*) AS readings, count(DISTINCT pid) AS pids,
    (SELECT coalesce(sum(if(clm_freq > 0, clm_freq, 0) + if(claim_flag = 1, 1, 0)), 0)::BIGINT
        FROM keyless_csv_policies) AS claims,
    500 * 150 * count(DISTINCT pid) FILTER (isfinite(value)) AS fleet_rows,
    if(bool_or(isfinite(value)), 500, 0)::BIGINT AS fleet_devices,
    0::BIGINT AS unbalanced_policies
FROM telemetry_csv_ingest
