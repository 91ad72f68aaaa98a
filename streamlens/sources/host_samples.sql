-- The monitor lines of 17 whole numbers, a real date and a time.
WITH parts AS (
    SELECT *,
        list_filter(string_split(line, ' '), lambda part: part <> '') AS f,
        f[18] || ' ' || f[19] AS stamp,
        try_strptime(stamp, '%m-%d-%Y %H:%M:%S') AS time
    FROM host_lines
)
SELECT host, line_no, epoch_ms(time) AS sample_ts,
    try_cast(f[4] AS BIGINT) AS free, try_cast(f[10] AS BIGINT) AS bo,
    try_cast(f[13] AS BIGINT) AS us, try_cast(f[14] AS BIGINT) AS sy,
    try_cast(f[16] AS BIGINT) AS wa
FROM parts
WHERE len(f) = 19
    AND strftime(time, '%m-%d-%Y %H:%M:%S') = stamp
    AND list_bool_and([regexp_full_match(part, '-?[0-9]{1,15}') FOR part IN f[1:17]])
