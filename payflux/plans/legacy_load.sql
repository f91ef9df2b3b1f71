-- Legacy rows loaded and rejected per table under the declared rules.
WITH cfg AS (
    SELECT *, institution_code IS NOT NULL AND count(*) OVER (PARTITION BY institution_code) = 1
              AND institution_name IS NOT NULL AND short_name IS NOT NULL AND type IS NOT NULL
              AND settlement_window IS NOT NULL AND fee_schedule IS NOT NULL
              AND max_tx_per_day IS NOT NULL AND supports_pix IS NOT NULL AND active IS NOT NULL
              AND created_at IS NOT NULL AND updated_at IS NOT NULL
              AND coalesce(type IN ('bank', 'fintech', 'payment_institution', 'credit_union'), false)
              AND coalesce(settlement_window IN ('D+0', 'D+1', 'D+2'), false)
              AND coalesce(max_tx_per_day > 0, false) AS ok
    FROM institution_configs
),
prt AS (
    SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1
              AND institution_code IS NOT NULL AND partner_name IS NOT NULL
              AND partnership_type IS NOT NULL AND contract_status IS NOT NULL
              AND fee_share IS NOT NULL AND since IS NOT NULL
              AND coalesce(partnership_type IN ('acquirer', 'issuer', 'correspondent'), false)
              AND coalesce(contract_status IN ('active', 'suspended', 'terminated'), false)
              AND coalesce(fee_share BETWEEN 0 AND 1, false)
              AND institution_code IN (SELECT institution_code FROM institution_configs
                                       WHERE institution_code IS NOT NULL) AS ok
    FROM institution_partners
),
usr AS (
    SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1
              AND full_name IS NOT NULL AND document IS NOT NULL AND email IS NOT NULL
              AND status IS NOT NULL AND created_at IS NOT NULL
              AND coalesce(status IN ('active', 'suspended', 'closed'), false) AS ok
    FROM users
),
acc AS (
    SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1
              AND user_id IS NOT NULL AND institution_code IS NOT NULL
              AND account_number IS NOT NULL AND account_type IS NOT NULL AND status IS NOT NULL
              AND balance IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
              AND coalesce(account_type IN ('checking', 'savings', 'payment'), false)
              AND coalesce(status IN ('active', 'blocked', 'closed'), false)
              AND institution_code IN (SELECT institution_code FROM institution_configs
                                       WHERE institution_code IS NOT NULL)
              AND user_id IN (SELECT id FROM users WHERE id IS NOT NULL) AS ok
    FROM legacy_accounts
),
lim AS (
    SELECT *, account_id IS NOT NULL AND count(*) OVER (PARTITION BY account_id) = 1
              AND daily_limit IS NOT NULL AND monthly_limit IS NOT NULL
              AND per_tx_limit IS NOT NULL AND updated_at IS NOT NULL
              AND coalesce(daily_limit >= 0 AND monthly_limit >= 0 AND per_tx_limit >= 0, false)
              AND account_id IN (SELECT id FROM legacy_accounts WHERE id IS NOT NULL) AS ok
    FROM account_limits
),
counts AS (
    SELECT 0 AS o, 'institution_configs' AS table_name, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected FROM cfg
    UNION ALL SELECT 1, 'institution_partners', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM prt
    UNION ALL SELECT 2, 'users', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM usr
    UNION ALL SELECT 3, 'legacy_accounts', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM acc
    UNION ALL SELECT 4, 'account_limits', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM lim
)
SELECT table_name, loaded::BIGINT AS rows_loaded, rejected::BIGINT AS rows_rejected
FROM counts ORDER BY o
