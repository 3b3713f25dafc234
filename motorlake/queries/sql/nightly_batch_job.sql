-- uses: bronze_readings, silver_readings, sensor_profile
SELECT unnest(names) AS table_name, row_count::BIGINT AS row_count
FROM (VALUES
    (['bronze_policies', 'silver_policies', 'dim_vehicle'], (SELECT count(*) FROM raw_policies)),
    (['bronze_readings'], (SELECT count(*) FROM bronze_readings)),
    (['silver_readings'], (SELECT count(*) FROM silver_readings)),
    (['dim_policyholder'], (SELECT count(DISTINCT person_id) FROM raw_policies)),
    (['claim_events', 'fact_claims'],
        (SELECT coalesce(sum(if(clm_freq > 0, clm_freq, 0) + if(claim_flag = 1, 1, 0)), 0) FROM raw_policies)),
    (['synthetic_fleet', 'fact_telematics'], (SELECT 500 * 150 * count(*) FROM sensor_profile))
) AS counts(names, row_count)
