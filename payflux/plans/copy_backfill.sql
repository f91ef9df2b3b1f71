-- Windows of 24 hours from the first ledger row on, with rows read, copied and dead-lettered.
WITH source AS (SELECT DISTINCT * FROM ledger_transactions WHERE created_at IS NOT NULL),
span AS (SELECT min(created_at) AS first_at, max(created_at) AS last_at FROM source),
windows AS (
    SELECT first_at + n * INTERVAL 24 HOUR AS window_start
    FROM span, range(10000) r(n) WHERE first_at + n * INTERVAL 24 HOUR <= last_at
), rows_in AS (
    SELECT *, amount IS NOT NULL AND amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
              AND type IN ('pix', 'card', 'ted', 'boleto') AS valid
    FROM windows LEFT JOIN source ON created_at >= window_start AND created_at < window_start + INTERVAL 24 HOUR
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(id) AS rows_read,
       count(id) FILTER (valid) AS rows_written, coalesce(sum(amount) FILTER (valid), 0) AS amount_written,
       count(id) FILTER (NOT valid) AS dead_lettered
FROM rows_in GROUP BY window_start
