-- How far each event is behind the newest creation time that arrived in an earlier millisecond.
SELECT endpoint_id, greatest(max(ts) OVER earlier - ts, 0) AS lag
FROM ad_events
WHERE ts IS NOT NULL
WINDOW earlier AS (ORDER BY ingest_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
