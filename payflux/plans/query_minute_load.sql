-- Mean finished-query duration and inserted rows per minute of the last hour.
SELECT date_trunc('minute', event_time::TIMESTAMP) AS minute,
       round_even(avg(query_duration_ms), 1)::DECIMAL(20,1) AS avg_ms,
       coalesce(sum(written_rows) FILTER (WHERE query_kind = 'Insert'), 0)::BIGINT AS inserted_rows
FROM query_log
WHERE type = 'QueryFinish' AND event_time::TIMESTAMP > TIMESTAMP '2026-06-20 23:00:00'
  AND event_time::TIMESTAMP <= TIMESTAMP '2026-06-21 00:00:00'
GROUP BY 1 ORDER BY 1
