-- uses: score_outcomes
SELECT model_version, fraud_probability AS threshold,
       count(*) FILTER (fraud_label = 1) OVER flagged AS tp,
       count(*) FILTER (fraud_label = 0) OVER flagged AS fp,
       tp / (tp + fp) AS alert_precision,
       tp / nullif(sum(fraud_label) OVER model, 0) AS recall,
       fp / nullif(sum(1 - fraud_label) OVER model, 0) AS false_alarm_rate,
       sum(if(fraud_label = 1, logged_amount, 0)) OVER flagged AS fraud_amount_caught
FROM score_outcomes
WINDOW model AS (PARTITION BY model_version),
       flagged AS (PARTITION BY model_version ORDER BY fraud_probability DESC)
QUALIFY row_number() OVER (PARTITION BY model_version, fraud_probability) = 1
