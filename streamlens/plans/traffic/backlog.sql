SELECT DISTINCT endpoint_id, epoch_sec,
    (sum(change) OVER (PARTITION BY endpoint_id ORDER BY epoch_sec))::BIGINT AS backlog
FROM queue_moves
