WITH phased AS (
    SELECT endpoint_id, ts, ingest_ts - ts AS delay, floor(seq / spike_interval)::BIGINT AS phase
    FROM ad_events JOIN endpoints USING (endpoint_id)
    WHERE ts IS NOT NULL AND spike_interval >= 1 AND spike_magnitude >= 2
), spikes AS (
    SELECT endpoint_id, phase // 2 AS spike_no, count(*) AS event_count,
        min(ts) AS first_ts, max(ts) AS last_ts, max(delay) AS peak_delay_ms
    FROM phased
    WHERE phase % 2 = 0
    GROUP BY ALL
)
SELECT *, (
    SELECT min(ts) FROM phased AS calm
    WHERE calm.endpoint_id = spikes.endpoint_id AND phase = 2 * spike_no + 1 AND delay <= 1000
) - last_ts AS recovery_ms
FROM spikes
