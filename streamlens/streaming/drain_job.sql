SELECT count(*) AS lines_read, coalesce(sum(strlen(line)), 0)::BIGINT AS bytes_read,
    0::BIGINT AS lines_written
FROM wire_lines
