-- Holds for prices that DuckDB prints without an exponent.
SELECT geo, price, geo || (price + 0)::VARCHAR AS join_key, count(*) AS event_count
FROM complete_events
GROUP BY geo, price
HAVING count(*) * 2000 >= (SELECT count(*) FROM complete_events)
