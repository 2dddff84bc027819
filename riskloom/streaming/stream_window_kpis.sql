WITH windowed AS (
    SELECT *, prediction = 1 AND fraud_probability >= 0.75 AS alert,
           time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM (SELECT DISTINCT * FROM score_log)
)
SELECT model_version, window_start, count(*) AS payments, count(*) FILTER (alert) AS alerts,
       100 * alerts / payments AS alert_rate_pct, sum(amount) AS volume
FROM windowed GROUP BY model_version, window_start
