-- A line's object is the shortest text from its first brace to a closing brace that is valid JSON.
WITH objects AS (
    SELECT *,
        string_split(substr(line, nullif(strpos(line, '{'), 0)), '}') AS pieces,
        list_filter(
            [array_to_string(pieces[1:n], '}') || '}' FOR n IN range(1, len(pieces))],
            lambda text: json_valid(text)
        )[1] AS object
    FROM wire_lines
), checked AS (
    SELECT *,
        json_extract_string(object, '$.value') AS value_text,
        json_extract_string(object, '$.ts') AS ts_text,
        CASE
            WHEN object IS NULL THEN 'no_object'
            WHEN json_type(object, '$.key') IS DISTINCT FROM 'VARCHAR' THEN 'bad_key'
            WHEN (regexp_full_match(value_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(value_text AS DOUBLE))) IS NOT TRUE THEN 'bad_value'
            WHEN regexp_full_match(ts_text, '[0-9]{1,15}') IS NOT TRUE THEN 'bad_ts'
            ELSE 'ok'
        END AS status
    FROM objects
)
SELECT line_id, endpoint_id, ingest_ts, status,
    if(status = 'ok', json_extract_string(object, '$.key'), NULL) AS geo,
    if(status = 'ok', try_cast(value_text AS DOUBLE), NULL) AS price,
    if(status = 'ok', try_cast(ts_text AS BIGINT), NULL) AS ts
FROM checked
