WITH expected AS (
    SELECT endpoint_id, unnest(range(planned_count)) AS seq FROM endpoints
), lost AS (
    SELECT endpoint_id, seq - row_number() OVER (PARTITION BY endpoint_id ORDER BY seq) AS gap
    FROM expected ANTI JOIN ad_events USING (endpoint_id, seq)
), holes AS (
    SELECT endpoint_id, sum(length)::BIGINT AS missing, count(*) AS gaps, max(length) AS longest
    FROM (SELECT endpoint_id, count(*) AS length FROM lost GROUP BY endpoint_id, gap)
    GROUP BY endpoint_id
), arrivals AS (
    SELECT endpoint_id, count(seq) AS received,
        count(seq) FILTER (seq < 0 OR seq >= planned_count) AS unexpected,
        count(DISTINCT seq) FILTER (seq >= 0 AND seq < planned_count) AS delivered
    FROM endpoints LEFT JOIN ad_events USING (endpoint_id)
    GROUP BY endpoint_id
)
SELECT arrivals.*, received - unexpected - delivered AS repeats, coalesce(missing, 0) AS missing,
    coalesce(gaps, 0) AS gaps, coalesce(longest, 0) AS longest_gap
FROM arrivals LEFT JOIN holes USING (endpoint_id)
