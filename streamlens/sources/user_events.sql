-- Business events that name a user and a time, in epoch milliseconds rounded down.
SELECT event_id, user_id, event_type, value, floor(epoch_us(ts) / 1000)::BIGINT AS time
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
