WITH drifts AS (
    SELECT endpoint_id, seq, ts - (start_ts + floor(seq / burst)::BIGINT * sleep_ms) AS drift
    FROM ad_events JOIN endpoints USING (endpoint_id)
    WHERE ts IS NOT NULL AND burst >= 1
        AND (coalesce(spike_interval, 0) = 0 OR coalesce(spike_magnitude, 0) = 0)
)
SELECT endpoint_id, count(*) AS event_count, min(drift) AS min_drift_ms,
    avg(drift) AS mean_drift_ms, max(drift) AS max_drift_ms, max([seq, drift])[2] AS final_drift_ms
FROM drifts
GROUP BY endpoint_id
