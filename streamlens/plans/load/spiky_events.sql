-- Walks over each endpoint's events one at a time, counting those in the open burst.
WITH RECURSIVE walk AS (
    SELECT endpoint_id, 0::BIGINT AS seq, start_ts AS ts, true AS in_spike, 1::BIGINT AS held
    FROM endpoints
    WHERE planned_count >= 1 AND burst >= 1 AND sleep_ms >= 0
        AND spike_interval >= 1 AND spike_magnitude >= 1
    UNION ALL
    SELECT endpoint_id, seq + 1, ts + if(is_full, sleep_ms, 0), (seq + 1) // spike_interval % 2 = 0,
        if(is_full, 1, held + 1)
    FROM (
        SELECT *, held >= burst::BIGINT * if(in_spike, spike_magnitude, 1) AS is_full
        FROM walk JOIN endpoints USING (endpoint_id)
        WHERE seq + 1 < planned_count
    )
)
SELECT endpoint_id, seq, ts, in_spike FROM walk
