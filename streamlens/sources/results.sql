-- The committed lines that fit a layout, typed, with their emit time.
WITH parts AS (
    SELECT *,
        '-?[0-9]{1,15}' AS n,
        '(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)' AS mean,
        string_split(trim(line, '()'), ',') AS f,
        CASE
            WHEN regexp_full_match(line, format('\([^,()]*,{0},{1},{0},{0},{0}\)', n, mean))
                THEN 'tuple'
            WHEN regexp_full_match(line, format('[^,()]*,{0},{0},{1},{0},{0}', n, mean)) THEN 'csv'
            WHEN regexp_full_match(line, format('\({0},{0},{0}\)', n)) THEN 'join'
        END AS layout,
        CASE layout
            WHEN 'tuple' THEN f
            WHEN 'csv' THEN [f[1], f[2], f[4], f[5], f[3], f[6]]
            WHEN 'join' THEN [NULL, f[1], NULL, NULL, f[2], f[3]]
        END AS field
    FROM result_lines
    WHERE NOT contains(file_path, '_temporary')
)
SELECT run_id, file_path, line_no, line, layout,
    field[1] AS geo,
    field[2]::BIGINT AS latency_ms,
    if(isfinite(try_cast(field[3] AS DOUBLE)), try_cast(field[3] AS DOUBLE), NULL) AS avg_price,
    field[4]::BIGINT AS event_count,
    field[5]::BIGINT AS max_ts,
    field[6]::BIGINT AS ingest_ts,
    max_ts + latency_ms AS emit_ts,
    floor(emit_ts / 1000)::BIGINT AS epoch_sec
FROM parts
WHERE layout = 'join'
    OR field[3] IN ('NaN', 'Infinity', '-Infinity')
    OR isfinite(try_cast(field[3] AS DOUBLE))
