-- Stretches of over five minutes without a successful sync run, and what was missed.
WITH ok AS (
    SELECT finished_at AS down_from, lead(finished_at) OVER (ORDER BY finished_at) AS up_at
    FROM sync_runs WHERE pipeline = 'ts_to_ch' AND status = 'ok'
      AND finished_at <= TIMESTAMPTZ '2026-06-21 00:00:00+00'
), down AS (
    SELECT *, coalesce(up_at, TIMESTAMPTZ '2026-06-21 00:00:00+00') AS until FROM ok
), tx AS (
    SELECT DISTINCT id, created_at, amount FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto')
)
SELECT down_from, up_at,
       ((epoch_us(until) - epoch_us(down_from)) / 1000000)::DECIMAL(28,6) AS duration_s,
       (SELECT count(*) FROM sync_runs r WHERE r.pipeline = 'ts_to_ch' AND r.status = 'error'
          AND r.finished_at BETWEEN down_from AND until) AS failed_runs,
       (SELECT count(*) FROM tx WHERE created_at >= down_from AND created_at < until) AS payments,
       coalesce((SELECT sum(amount) FROM tx WHERE created_at >= down_from AND created_at < until), 0)
           ::DECIMAL(28,2) AS amount
FROM down WHERE epoch_us(until) - epoch_us(down_from) > 300000000
