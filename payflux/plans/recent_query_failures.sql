-- The twenty most recent failed queries.
SELECT event_time::TIMESTAMP AS event_time, type, query_kind, query, exception
FROM query_log WHERE type IN ('ExceptionWhileProcessing', 'ExceptionBeforeStart')
ORDER BY event_time DESC, query LIMIT 20
