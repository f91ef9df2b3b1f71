-- Count, total and exact 95th percentile of the amounts of 30 days, per day, institution and rail.
WITH cur AS (
    SELECT source_institution, type, amount, CAST(created_at AS DATE) AS on_day FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
), days AS (
    SELECT CAST(unnest(generate_series(min(on_day), max(on_day), INTERVAL 1 DAY)) AS DATE) AS day FROM cur
)
SELECT day, source_institution, type, count(*) AS tx_count, sum(amount) AS total_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.95) AS p95_amount
FROM days JOIN cur ON on_day BETWEEN day - 29 AND day GROUP BY ALL
