-- Active legacy accounts and balances per institution and account type.
SELECT a.institution_code, c.institution_name, a.account_type,
       count(*)::BIGINT AS active_accounts, sum(a.balance)::DECIMAL(28,2) AS total_balance,
       -- mean rounded half away from zero, computed on whole cents
       ((sign(sum(a.balance)) * ((2 * abs(sum(a.balance) * 100)::HUGEINT + count(*))
          // (2 * count(*))))::DOUBLE / 100)::DECIMAL(22,2) AS avg_balance
FROM legacy_accounts a JOIN institution_configs c ON c.institution_code = a.institution_code
WHERE a.status = 'active'
GROUP BY ALL ORDER BY 1, 3
