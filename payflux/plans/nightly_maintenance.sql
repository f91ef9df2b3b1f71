-- What seven nights up to the reporting instant leave in the ledger and its rollups.
WITH tx AS (
    SELECT DISTINCT id, created_at, amount FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto')
), held AS (
    SELECT 'ledger' AS table_name, * FROM tx WHERE created_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00'
       AND created_at < TIMESTAMPTZ '2026-06-21 00:00:00+00'
    UNION ALL SELECT 'volume_hourly', * FROM tx WHERE created_at < TIMESTAMPTZ '2026-06-20 23:00:00+00'
    UNION ALL SELECT 'settlement_daily', * FROM tx WHERE created_at < TIMESTAMPTZ '2026-06-20 00:00:00+00'
)
SELECT table_name, CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day,
       count(*) AS tx_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM held GROUP BY table_name
