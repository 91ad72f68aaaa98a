SELECT endpoint_id, geo, slice_index, len(range(slice_index, planned_count, keys)) AS event_count
FROM key_slices
