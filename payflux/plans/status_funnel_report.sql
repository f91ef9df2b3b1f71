-- Count and mean whole-second settlement latency per rail and status.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
)
SELECT type, status, count(*)::BIGINT AS tx,
       round(sum(epoch(date_trunc('second', settled_at)) - epoch(date_trunc('second', created_at)))
             / nullif(count(settled_at), 0), 1)::DECIMAL(20,1) AS avg_settle_seconds
FROM cur GROUP BY ALL ORDER BY type, tx DESC, status
