WITH counts AS (
    SELECT (ingest_ts // 2000 - back) * 2000 AS window_start, geo, count(*) AS event_count
    FROM ad_events, range(4) AS slides(back)
    WHERE geo IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (whole ORDER BY event_count DESC, geo))::INTEGER AS place,
    geo, event_count, count(*) OVER whole AS window_keys,
    event_count / sum(event_count) OVER whole AS load_share
FROM counts
WINDOW whole AS (PARTITION BY window_start)
QUALIFY place <= 3
