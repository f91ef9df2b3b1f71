-- Reconciliation events off by strictly more than one cent.
SELECT DISTINCT id, transaction_id, transaction_created_at::TIMESTAMP AS transaction_created_at,
       event_type, amount_expected, amount_received,
       (amount_received - amount_expected)::DECIMAL(19,2) AS difference
FROM reconciliation_events
WHERE abs(amount_received - amount_expected) > 0.01
ORDER BY id
