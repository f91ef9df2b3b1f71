-- Hours whose failed share exceeds the 24-hour baseline by 3 standard deviations.
WITH ledger AS (
    SELECT DISTINCT * FROM ledger_transactions
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'card', 'ted', 'boleto') AND created_at IS NOT NULL
),
h AS (SELECT date_trunc('hour', created_at::TIMESTAMP) AS bucket, count(*) AS total,
             count(*) FILTER (WHERE status = 'failed') AS failed
      FROM ledger GROUP BY 1),
w AS (SELECT bucket, total, failed, failed::DOUBLE / total AS share,
             avg(failed::DOUBLE / total) OVER b AS baseline_mean,
             stddev_samp(failed::DOUBLE / total) OVER b AS baseline_stddev,
             count(*) OVER b AS k
      FROM h WINDOW b AS (ORDER BY bucket RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT bucket, total::BIGINT AS total, failed::BIGINT AS failed, share, baseline_mean, baseline_stddev
FROM w WHERE k >= 2 AND share > baseline_mean + 3 * baseline_stddev ORDER BY bucket
