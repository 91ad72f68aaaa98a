SELECT * EXCLUDE (ingest_ts) FROM binary_records
