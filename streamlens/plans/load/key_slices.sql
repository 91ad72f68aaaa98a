-- The geos in the slice of each endpoint that has a usable key fraction.
WITH places AS (
    SELECT geo, row_number() OVER (ORDER BY geo_index, geo) - 1 AS place FROM geo_codes
), lists AS (
    SELECT *, coalesce(key_fraction, 1) AS share, count(*) OVER (PARTITION BY endpoint_id) AS length
    FROM endpoints JOIN places ON profile <> 'float' OR place < 100
)
SELECT *, row_number() OVER (own ORDER BY place) - 1 AS slice_index, count(*) OVER own AS keys
FROM lists
WHERE (share > 0 AND share <= 1 AND place < trunc(length * share))
    OR (share < 0 AND share >= -1 AND place >= trunc(length * (1 + share)))
WINDOW own AS (PARTITION BY endpoint_id)
