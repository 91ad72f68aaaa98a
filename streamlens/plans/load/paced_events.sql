WITH planned AS (
    SELECT *, unnest(range(planned_count)) AS seq FROM endpoints WHERE burst >= 1 AND sleep_ms >= 0
)
SELECT endpoint_id, seq, start_ts + seq // burst * sleep_ms AS ts FROM planned
