-- Distinct child rows whose declared or soft foreign key has no parent.
SELECT relation, orphans FROM (
    SELECT 0 AS o, 'accounts.institution_code' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM accounts) c WHERE c.institution_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution_configs p WHERE p.institution_code = c.institution_code)
    UNION ALL SELECT 1 AS o, 'legacy_accounts.institution_code' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM legacy_accounts) c WHERE c.institution_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution_configs p WHERE p.institution_code = c.institution_code)
    UNION ALL SELECT 2 AS o, 'institution_partners.institution_code' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM institution_partners) c WHERE c.institution_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution_configs p WHERE p.institution_code = c.institution_code)
    UNION ALL SELECT 3 AS o, 'ledger_transactions.source_institution' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM ledger_transactions) c WHERE c.source_institution IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution_configs p WHERE p.institution_code = c.source_institution)
    UNION ALL SELECT 4 AS o, 'ledger_transactions.destination_institution' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM ledger_transactions) c WHERE c.destination_institution IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution_configs p WHERE p.institution_code = c.destination_institution)
    UNION ALL SELECT 5 AS o, 'ledger_transactions.source_account_id' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM ledger_transactions) c WHERE c.source_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.id = c.source_account_id)
    UNION ALL SELECT 6 AS o, 'ledger_transactions.destination_account_id' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM ledger_transactions) c WHERE c.destination_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.id = c.destination_account_id)
    UNION ALL SELECT 7 AS o, 'reconciliation_events.transaction_id' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM reconciliation_events) c WHERE c.transaction_id IS NOT NULL AND c.transaction_created_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_transactions p WHERE p.id = c.transaction_id AND p.created_at = c.transaction_created_at)
    UNION ALL SELECT 8 AS o, 'legacy_accounts.user_id' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM legacy_accounts) c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
    UNION ALL SELECT 9 AS o, 'account_limits.account_id' AS relation, count(*)::BIGINT AS orphans FROM (SELECT DISTINCT * FROM account_limits) c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legacy_accounts p WHERE p.id = c.account_id)
) ORDER BY o
