SELECT run_id, host, epoch_sec,
    max(amount) FILTER (metric = 'created') AS created,
    max(amount) FILTER (metric = 'sent') AS sent,
    max(amount) FILTER (metric = 'queued') AS queued
FROM current_samples
WHERE metric IN ('created', 'sent', 'queued')
GROUP BY ALL
