SELECT leg_id, match_id, side, ingest_ts, opened_ts + 30000 AS expired_ts, sides_held
FROM settled_legs
WHERE outcome = 'expired'
