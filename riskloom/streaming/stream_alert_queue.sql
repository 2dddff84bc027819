WITH scores AS (SELECT *, prediction = 1 AND fraud_probability >= 0.75 AS alert FROM score_log)
SELECT transaction_id, ts, if(alert, 'open', 'closed') AS status,
       min(scored_at) FILTER (alert) OVER (PARTITION BY transaction_id, ts) AS first_alert_at,
       scored_at AS last_scored_at, model_version, fraud_probability, amount
FROM scores
QUALIFY first_alert_at IS NOT NULL AND row_number() OVER (
    PARTITION BY transaction_id, ts ORDER BY scored_at DESC, model_version DESC) = 1
