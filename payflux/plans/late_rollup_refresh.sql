-- Hourly buckets of the copy that differ between the deliveries before a point and all of them.
WITH start AS (
    SELECT min(ingest_seq) AS seq FROM transaction_versions
    WHERE created_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00'
), before AS (
    SELECT * FROM transaction_versions, start WHERE ingest_seq < seq
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
), everything AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
), o AS (
    SELECT date_trunc('hour', created_at) AS bucket, type, status, count(*) AS n, sum(amount) AS total
    FROM before GROUP BY ALL
), n AS (
    SELECT date_trunc('hour', created_at) AS bucket, type, status, count(*) AS n, sum(amount) AS total
    FROM everything GROUP BY ALL
)
SELECT bucket, type, status, coalesce(o.n, 0) AS old_count, coalesce(n.n, 0) AS new_count,
       coalesce(o.total, 0) AS old_amount, coalesce(n.total, 0) AS new_amount
FROM o FULL JOIN n USING (bucket, type, status)
WHERE old_count <> new_count OR old_amount <> new_amount
