-- Tries every rate from 1 to the endpoint's peak.
WITH seconds AS (
    SELECT endpoint_id, epoch_sec, count(*) AS created
    FROM queue_moves
    WHERE change > 0
    GROUP BY ALL
), rates AS (
    SELECT endpoint_id, max(created) AS peak_rate, unnest(generate_series(1, max(created))) AS rate
    FROM seconds
    GROUP BY endpoint_id
), surpluses AS (
    SELECT *, sum(created) OVER (PARTITION BY endpoint_id, rate ORDER BY epoch_sec)
        - rate * epoch_sec AS surplus
    FROM seconds JOIN rates USING (endpoint_id)
), queues AS (
    SELECT *, surplus - min(surplus - created + rate)
        OVER (PARTITION BY endpoint_id, rate ORDER BY epoch_sec) AS queue
    FROM surpluses
)
SELECT endpoint_id, rate AS required_rate, greatest(max(queue), 0)::BIGINT AS peak_queue, peak_rate
FROM queues LEFT JOIN endpoints USING (endpoint_id)
GROUP BY endpoint_id, rate, peak_rate, queue_limit
HAVING max(queue) <= if(queue_limit >= 0, queue_limit, 10000)
QUALIFY rate = min(rate) OVER (PARTITION BY endpoint_id)
