-- Walks over each id's legs one at a time, remembering the sides that its open match holds.
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingest_ts, leg_id) AS place
    FROM join_legs
    WHERE match_id IS NOT NULL AND side IN ('view', 'purchase', 'receipt')
), walk AS (
    SELECT match_id, place, leg_id AS first_leg_id, ingest_ts AS opened_ts, [side] AS held,
        false AS repeats
    FROM legs
    WHERE place = 1
    UNION ALL
    SELECT match_id, place, if(opens, leg_id, first_leg_id), if(opens, ingest_ts, opened_ts),
        if(opens, [side], list_distinct(list_append(held, side))),
        NOT opens AND list_contains(held, side)
    FROM (
        SELECT legs.*, first_leg_id, opened_ts, held,
            len(held) = 3 OR ingest_ts > opened_ts + 30000 AS opens
        FROM walk JOIN legs ON legs.match_id = walk.match_id AND legs.place = walk.place + 1
    )
)
SELECT *,
    (max(len(held)) OVER (PARTITION BY first_leg_id))::INTEGER AS sides_held,
    if(repeats, 'conflict', if(sides_held = 3, 'joined', 'expired')) AS outcome
FROM legs JOIN walk USING (match_id, place)
