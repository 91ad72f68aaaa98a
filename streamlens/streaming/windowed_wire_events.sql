-- Each valid event in its four windows.
SELECT events.*, (ingest_ts // 2000 - back) * 2000 AS window_start
FROM valid_events AS events, range(4) AS slides(back)
