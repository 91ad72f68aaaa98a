-- The windowed events of listed endpoints, with the side of the join that they feed.
SELECT events.*, port_index % 2 = 0 AS is_left
FROM windowed_events AS events JOIN endpoints USING (endpoint_id)
