SELECT * FROM wire_pairs WHERE max_ts % 1000 = 0
