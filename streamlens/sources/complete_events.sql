-- The stored events that a window can use.
SELECT * FROM ad_events WHERE geo IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
