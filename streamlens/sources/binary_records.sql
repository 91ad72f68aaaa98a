-- Every whole 16-byte record of the captures.
WITH records AS (
    SELECT *, unnest(range(octet_length(payload) // 16)) AS record_no FROM binary_captures
), fields AS (
    SELECT *,
        substr(hex(payload), record_no * 32 + 1, 32) AS digits,
        ('0x' || digits[1:8])::BIGINT AS key_bits,
        ('0x' || digits[9:16])::BIGINT AS price_bits
    FROM records
)
SELECT capture_id, endpoint_id, ingest_ts, record_no,
    (key_bits - key_bits // 2147483648 * 4294967296)::INTEGER AS geo_index,
    (price_bits - price_bits // 2147483648 * 4294967296)::INTEGER AS price,
    try_cast(('0x' || digits[17:32])::UBIGINT AS BIGINT) AS ts
FROM fields
