WITH flagged AS (
    SELECT *, count(DISTINCT is_left) OVER (PARTITION BY window_start, geo) = 2 AS is_matched
    FROM sided_events
), sides AS (
    SELECT window_start,
        count(*) FILTER (is_left) AS left_events,
        count(*) FILTER (NOT is_left) AS right_events,
        count(*) FILTER (is_left AND is_matched) AS left_matched,
        count(*) FILTER (NOT is_left AND is_matched) AS right_matched
    FROM flagged
    GROUP BY ALL
), paired AS (
    SELECT window_start, count(*) AS pairs FROM event_pairs GROUP BY ALL
)
SELECT sides.*, coalesce(pairs, 0) AS pair_count,
    pair_count / nullif(left_events * right_events, 0) AS selectivity
FROM sides LEFT JOIN paired USING (window_start)
