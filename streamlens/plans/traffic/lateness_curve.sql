WITH steps AS (
    SELECT ceil(lag / 1000)::BIGINT AS lateness_s, count(*) AS saved FROM event_lags GROUP BY ALL
)
SELECT *, (sum(saved) OVER (ORDER BY lateness_s DESC) - saved)::BIGINT AS dropped,
    dropped / sum(saved) OVER () AS dropped_share
FROM steps
