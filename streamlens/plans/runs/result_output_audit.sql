WITH files AS (
    SELECT run_id,
        count(DISTINCT file_path) FILTER (NOT contains(file_path, '_temporary')) AS file_count,
        count(*) FILTER (contains(file_path, '_temporary')) AS temporary_lines,
        count(line) AS all_lines
    FROM bench_runs FULL JOIN result_lines USING (run_id)
    GROUP BY ALL
), pauses AS (
    SELECT run_id, count(*) AS found, count(DISTINCT (line, nth)) AS originals,
        max(pause) AS longest_silence_ms
    FROM (
        SELECT *, emit_ts - lag(emit_ts) OVER (PARTITION BY run_id ORDER BY emit_ts) AS pause,
            row_number() OVER (PARTITION BY run_id, file_path, line) AS nth
        FROM results
    )
    GROUP BY run_id
)
SELECT run_id, file_count, temporary_lines, coalesce(found, 0) AS result_count,
    all_lines - temporary_lines - result_count AS bad_lines,
    coalesce(found - originals, 0) AS rewritten, longest_silence_ms
FROM files LEFT JOIN pauses USING (run_id)
