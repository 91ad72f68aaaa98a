-- The typed events of the valid wire lines.
SELECT endpoint_id, ingest_ts, geo, price, ts FROM parse_events WHERE status = 'ok'
