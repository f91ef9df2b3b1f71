-- Per (day, rail, status): count and whole-second latency state.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
)
SELECT created_at::TIMESTAMP::DATE AS day, type, status, count(*)::BIGINT AS tx_count,
       sum(epoch(date_trunc('second', settled_at)) - epoch(date_trunc('second', created_at)))
           ::BIGINT AS latency_sum_s,
       count(settled_at)::BIGINT AS latency_count
FROM cur GROUP BY ALL ORDER BY 1, 2, 3
