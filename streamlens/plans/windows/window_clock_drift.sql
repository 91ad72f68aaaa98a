WITH arrived AS (
    SELECT window_start, geo, count(*) AS events, avg(price) AS arrival_avg,
        count(*) FILTER (ts >= window_start AND ts < window_start + 8000) AS by_both
    FROM windowed_events
    GROUP BY ALL
), created AS (
    SELECT (floor(ts / 2000)::BIGINT - back) * 2000 AS window_start, geo,
        count(*) AS events, avg(price) AS creation_avg
    FROM complete_events, range(4) AS slides(back)
    GROUP BY ALL
)
SELECT window_start, geo, coalesce(arrived.events, 0) AS arrival_count, arrival_avg,
    coalesce(created.events, 0) AS creation_count, creation_avg, coalesce(by_both, 0) AS both_count
FROM arrived FULL JOIN created USING (window_start, geo)
