-- Events, divergent events and net difference per event type.
WITH ev AS (SELECT DISTINCT * FROM reconciliation_events)
SELECT event_type, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE abs(amount_received - amount_expected) > 0.01)::BIGINT AS divergent,
       sum(amount_received - amount_expected)::DECIMAL(28,2) AS sum_difference
FROM ev GROUP BY 1 ORDER BY n DESC, event_type
