-- Every line of the latency feeds, with its latency if it is a whole number.
SELECT run_id, ingest_ts,
    if(regexp_full_match(line, '-?[0-9]{1,15}'), try_cast(line AS BIGINT), NULL) AS latency_ms
FROM latency_lines
