WITH scores AS (
    SELECT DISTINCT *, CAST(ts AS DATE) AS txn_date,
           prediction = 1 AND fraud_probability >= 0.75 AS alert
    FROM score_log
), calendar AS (
    SELECT model_version, source_tag,
           CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE)
               AS txn_date
    FROM scores GROUP BY model_version, source_tag
), daily AS (
    SELECT model_version, source_tag, txn_date, count(alert) AS payments,
           count(*) FILTER (alert) AS alerts,
           coalesce(sum(amount) FILTER (alert), 0) AS alert_amount
    FROM calendar LEFT JOIN scores USING (model_version, source_tag, txn_date) GROUP BY ALL
)
SELECT *,
       100 * sum(alerts) OVER one_week / nullif(sum(payments) OVER one_week, 0) AS alert_rate_7d_pct
FROM daily
WINDOW one_week AS (PARTITION BY model_version, source_tag ORDER BY txn_date ROWS 6 PRECEDING)
