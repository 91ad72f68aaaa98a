-- Holds for prices that DuckDB prints without an exponent.
SELECT event_id, endpoint_id,
    json_object(
        'key', geo, 'value', regexp_replace((price + 0)::VARCHAR, '\.0$', ''), 'ts', ts::VARCHAR
    )::VARCHAR AS line
FROM complete_events
