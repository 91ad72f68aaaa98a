WITH configs AS (
    SELECT config_id, usecase, filter_factor,
        usecase = 'KeyedWindowedAggregation' AND NOT use_window AS batched,
        if(batched, batch_ms, window_ms) AS length,
        if(batched, batch_ms, slide_ms) AS slide,
        slide BETWEEN 1 AND length AS has_windows,
        CASE usecase
            WHEN 'KeyedWindowedAggregation' THEN has_windows AND use_window IS NOT NULL
            WHEN 'GlobalWindowedAggregation' THEN has_windows
            WHEN 'WindowedJoin' THEN has_windows AND filter_factor >= 1
            WHEN 'DummyConsumer' THEN true
        END AS accepted
    FROM job_configs
), candidates AS (
    SELECT *, (ingest_ts // slide - unnest(range(length // slide + 1))) * slide AS window_start
    FROM valid_events, (SELECT * FROM configs WHERE accepted AND usecase <> 'DummyConsumer')
), windowed AS (
    SELECT candidates.*, port_index % 2 = 0 AS is_left
    FROM candidates LEFT JOIN endpoints USING (endpoint_id)
    WHERE ingest_ts < window_start + length
), written AS (
    SELECT config_id FROM windowed WHERE usecase = 'KeyedWindowedAggregation'
    GROUP BY config_id, window_start, geo
    UNION ALL
    SELECT config_id FROM windowed WHERE usecase = 'GlobalWindowedAggregation'
    GROUP BY config_id, window_start
    UNION ALL
    SELECT config_id FROM windowed AS l JOIN windowed AS r USING (config_id, window_start, geo)
    WHERE l.usecase = 'WindowedJoin' AND l.is_left AND NOT r.is_left
        AND greatest(l.ts, r.ts) % nullif(l.filter_factor, 0) = 0
)
SELECT config_id, if(accepted, 'ok', 'rejected') AS status,
    if(accepted, count(written.config_id), NULL) AS result_rows
FROM configs LEFT JOIN written USING (config_id)
GROUP BY config_id, accepted
