-- uses: device_risk_ranking, device_daily_risk, trip_summary, harsh_driving_events, anomaly_episodes
SELECT *, if(distance_km >= 1, 100 * harsh_events / distance_km, NULL) AS harsh_per_100km
FROM (
    SELECT device_id, total_events, anomaly_rate, risk_rank,
        (SELECT count(*) FROM device_daily_risk WHERE device_id = r.device_id) AS active_days,
        (SELECT count(*) FROM trip_summary WHERE device_id = r.device_id) AS trips,
        (SELECT count(*) FROM harsh_driving_events WHERE device_id = r.device_id) AS harsh_events,
        (SELECT count(*) FROM anomaly_episodes WHERE device_id = r.device_id) AS episodes,
        (SELECT coalesce(sum(end_ms - start_ms), 0)::BIGINT FROM trip_summary WHERE device_id = r.device_id)
            AS driving_ms,
        (SELECT coalesce(sum(distance_km), 0) FROM trip_summary WHERE device_id = r.device_id) AS distance_km,
        (SELECT max(week_rate) FROM device_daily_risk WHERE device_id = r.device_id) AS worst_week_rate
    FROM device_risk_ranking AS r
    WHERE device_id IS NOT NULL
)
