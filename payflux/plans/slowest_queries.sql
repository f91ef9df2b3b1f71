-- Fifteen statements with the highest mean duration.
WITH s AS (
    SELECT regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS statement,
           query_duration_ms
    FROM query_log WHERE type = 'QueryFinish'
)
SELECT statement, left(statement, 80) AS query, count(*)::BIGINT AS calls,
       round(sum(query_duration_ms)::DECIMAL(38,2) / count(*), 2)::DECIMAL(20,2) AS mean_ms,
       sum(query_duration_ms)::BIGINT AS total_ms
FROM s GROUP BY 1 ORDER BY mean_ms DESC, statement LIMIT 15
