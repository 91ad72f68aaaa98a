WITH levels AS (
    SELECT *, backlog > if(queue_limit >= 0, queue_limit, 10000) AS is_over,
        lead(epoch_sec) OVER in_order - 1 AS until_sec,
        count(*) FILTER (NOT is_over) OVER in_order AS episode
    FROM backlog AS depths LEFT JOIN endpoints USING (endpoint_id)
    WINDOW in_order AS (PARTITION BY endpoint_id ORDER BY epoch_sec)
)
SELECT endpoint_id, min(epoch_sec) AS first_sec, max(until_sec) AS last_sec,
    max(backlog) AS peak_backlog, first(epoch_sec ORDER BY backlog DESC, epoch_sec) AS peak_sec
FROM levels
WHERE is_over
GROUP BY endpoint_id, episode
