SELECT window_start, count(*) AS geo_count, sum(event_count)::BIGINT AS event_count,
    sum(avg_price * event_count) / sum(event_count) AS avg_price,
    min(avg_price) AS min_geo_avg, max(avg_price) AS max_geo_avg, max(max_ts) AS max_ts
FROM keyed_window_avg
GROUP BY window_start
