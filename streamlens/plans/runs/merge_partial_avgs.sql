SELECT run_id, if(grouping(geo) = 0, 'geo', 'run') AS grain, coalesce(geo, '') AS geo,
    count(*) AS window_results, sum(event_count)::BIGINT AS event_count,
    sum(avg_price * event_count) / sum(event_count) AS avg_price,
    max(max_ts) AS max_ts, max([max_ts, ingest_ts])[2] AS ingest_ts
FROM results
WHERE avg_price IS NOT NULL AND event_count > 0
GROUP BY GROUPING SETS ((run_id, geo), (run_id))
