WITH scores AS (SELECT *, prediction = 1 AND fraud_probability >= 0.75 AS alert FROM score_log)
SELECT model_version, count(*) AS scored_rows, count(*) FILTER (alert) AS alert_rows,
       100 * count(*) FILTER (alert) / count(*) AS alert_rate_pct,
       count(DISTINCT (transaction_id, ts)) AS scored_payments,
       count(DISTINCT (transaction_id, ts)) FILTER (alert) AS alert_payments,
       (SELECT coalesce(sum(amount), 0) FROM txn_history) AS total_volume
FROM scores GROUP BY model_version
