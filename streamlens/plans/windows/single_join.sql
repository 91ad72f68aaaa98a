SELECT first_leg_id, match_id, opened_ts, max(ingest_ts) AS joined_ts,
    max(geo) FILTER (side = 'view') AS geo,
    max(price) FILTER (side = 'purchase') AS price,
    max(channel) FILTER (side = 'receipt') AS channel
FROM settled_legs
WHERE outcome = 'joined'
GROUP BY ALL
