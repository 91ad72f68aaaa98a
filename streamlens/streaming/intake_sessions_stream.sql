WITH arrivals AS (
    SELECT endpoint_id, ingest_ts, count(*) AS lines,
        ingest_ts - lag(ingest_ts) OVER (PARTITION BY endpoint_id ORDER BY ingest_ts) AS pause
    FROM wire_lines
    GROUP BY endpoint_id, ingest_ts
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 8000) OVER (PARTITION BY endpoint_id ORDER BY ingest_ts) AS stalls
    FROM arrivals
)
SELECT endpoint_id, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
    sum(lines)::BIGINT AS line_count, max(pause) FILTER (pause > 8000) AS stall_ms
FROM numbered
GROUP BY endpoint_id, stalls
