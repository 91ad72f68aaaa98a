WITH settings AS (
    SELECT * FROM (VALUES ('max_ts'), ('ingest_ts')) AS clocks(clock),
        (VALUES (1), (10), (100), (1000)) AS factors(factor)
), kept AS (
    SELECT clock, factor, count(*) AS pairs, avg(latency_ms) AS mean_ms
    FROM event_pairs, settings
    WHERE if(clock = 'max_ts', max_ts, ingest_ts) % factor = 0
    GROUP BY ALL
)
SELECT clock, factor, coalesce(pairs, 0) AS pair_count, mean_ms
FROM settings LEFT JOIN kept USING (clock, factor)
