-- Count and volume per rail over the last 5 minutes of the copy, with a total.
WITH cur AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY source_institution, type, created_at, id
                               ORDER BY version DESC, ingest_seq DESC) = 1
),
a AS (SELECT max(created_at) AS t FROM transaction_versions),
w AS (SELECT cur.* FROM cur, a WHERE cur.created_at > a.t - INTERVAL 5 MINUTE)
SELECT type, count(*)::BIGINT AS tx, sum(amount)::DECIMAL(28,2) AS sum_amount,
       (SELECT t::TIMESTAMP FROM a) AS as_of, 5 AS window_minutes
FROM w GROUP BY ROLLUP (type)
ORDER BY grouping(type) DESC, tx DESC, type
