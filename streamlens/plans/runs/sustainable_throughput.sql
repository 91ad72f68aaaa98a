WITH sizes AS (
    SELECT engine, usecase, workers, count(*) AS run_count,
        count(*) FILTER (sustained) AS sustained_runs,
        max(offered_rate) FILTER (sustained) AS best_rate,
        min(offered_rate) FILTER (NOT sustained) AS lowest_failed_rate
    FROM run_sustainability JOIN bench_runs USING (run_id)
    WHERE end_ts IS NOT NULL AND sustained IS NOT NULL
    GROUP BY ALL
)
SELECT *, best_rate / (
    SELECT base.best_rate FROM sizes AS base
    WHERE base.engine = sizes.engine AND base.usecase = sizes.usecase AND base.best_rate > 0
    ORDER BY base.workers LIMIT 1
) AS speedup
FROM sizes
