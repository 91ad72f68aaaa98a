WITH slides AS (
    SELECT run_id, engine, start_ts, end_ts,
        epoch_sec * 1000 - (epoch_sec * 1000 % slide_ms + slide_ms) % slide_ms AS slide_start,
        slide_start + slide_ms AS slide_end, sum(amount)::BIGINT AS sent_count
    FROM current_samples JOIN bench_runs USING (run_id)
    WHERE metric = 'sent' AND slide_ms >= 1 AND usecase <> 'DummyConsumer'
    GROUP BY ALL
)
SELECT run_id, engine, slide_start, slide_end, sent_count
FROM slides
WHERE sent_count > 0 AND slide_start >= start_ts AND slide_end <= coalesce(end_ts, slide_end)
    AND NOT EXISTS (
        SELECT 1 FROM results
        WHERE results.run_id = slides.run_id AND ingest_ts >= slide_start AND ingest_ts < slide_end
    )
