WITH slices AS (
    SELECT endpoint_id, host, port_index % 2 = 0 AS is_left, list(geo) AS geos
    FROM key_slices
    GROUP BY ALL
)
SELECT l.endpoint_id AS left_id, r.endpoint_id AS right_id,
    len(l.geos) AS left_keys, len(r.geos) AS right_keys,
    len(list_intersect(l.geos, r.geos)) AS shared_keys,
    shared_keys / (left_keys * right_keys) AS selectivity
FROM slices AS l JOIN slices AS r USING (host)
WHERE l.is_left AND NOT r.is_left
