SELECT * EXCLUDE (line, emit_ts, epoch_sec) FROM results
