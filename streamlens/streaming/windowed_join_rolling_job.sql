SELECT * FROM wire_pairs WHERE ingest_ts % 1000 = 0
