WITH points AS (
    SELECT run_id, latency_ms AS y, (emit_ts - min(emit_ts) OVER (PARTITION BY run_id)) / 1000 AS x
    FROM results
)
SELECT run_id, count(*) AS result_count, max(x) AS span_s,
    if(max(x) > 0, regr_slope(y, x), NULL) AS slope_ms_per_s,
    if(max(x) > 0 AND max(y) > min(y), corr(y, x), NULL) AS correlation
FROM points
GROUP BY run_id
