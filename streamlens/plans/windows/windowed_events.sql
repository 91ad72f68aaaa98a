-- Each complete event in its four windows of arrival time.
SELECT events.*, (ingest_ts // 2000 - back) * 2000 AS window_start
FROM complete_events AS events, range(4) AS slides(back)
