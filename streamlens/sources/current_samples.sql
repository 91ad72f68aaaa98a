-- From the newest copy of each series file, the last readable line for each second.
WITH newest AS (
    SELECT * FROM stat_lines
    QUALIFY written_ts = max(written_ts) OVER (PARTITION BY run_id, host, metric)
)
SELECT run_id, host, metric,
    split_part(line, ',', 1)::BIGINT AS epoch_sec,
    arg_max(split_part(line, ',', 2)::BIGINT, line_no) AS amount
FROM newest
WHERE regexp_full_match(line, '-?[0-9]{1,15},-?[0-9]{1,15}')
GROUP BY ALL
