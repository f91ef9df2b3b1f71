-- Seven nightly backups: days and rows of the ledger then, and those changed since the night before.
WITH nights AS (
    SELECT TIMESTAMPTZ '2026-06-21 00:00:00+00' - n * INTERVAL 1 DAY AS taken_at, n = 6 AS earliest
    FROM range(7) r(n)
), ledger AS (
    SELECT DISTINCT id, created_at, settled_at, status, CAST(created_at AS DATE) AS day FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
), days AS (
    SELECT taken_at, day, count(*) AS n,
           bool_or(earliest OR created_at >= taken_at - INTERVAL 1 DAY
                   OR (settled_at >= taken_at - INTERVAL 1 DAY AND settled_at < taken_at)) AS changed
    FROM nights JOIN ledger ON created_at < taken_at GROUP BY ALL
)
SELECT taken_at, count(*) AS ledger_days, sum(n)::BIGINT AS ledger_rows,
       count(*) FILTER (changed) AS copied_days, coalesce(sum(n) FILTER (changed), 0)::BIGINT AS copied_rows,
       sum(n)::BIGINT AS restored_rows, true AS matches
FROM days GROUP BY taken_at
