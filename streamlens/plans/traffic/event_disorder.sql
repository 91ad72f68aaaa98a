SELECT endpoint_id, count(*) AS event_count, count(*) FILTER (lag > 0) AS behind,
    count(*) FILTER (lag > 2000) AS behind_slide, count(*) FILTER (lag > 8000) AS behind_window,
    avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms
FROM event_lags
GROUP BY endpoint_id
