-- uses: placed_history
SELECT model_version, rule,
       count(*) FILTER (flags) AS flagged,
       count(*) FILTER (flags AND fraud) AS caught,
       count(*) FILTER (flags AND fraud AND NOT alert) AS added_catches,
       count(*) FILTER (fraud) AS frauds,
       caught / nullif(flagged, 0) AS flag_precision,
       caught / nullif(frauds, 0) AS recall
FROM (
    SELECT model_version, fraud_label = 1 AS fraud,
           prediction = 1 AND fraud_probability >= 0.75 AS alert,
           unnest(['model_alert', 'outlier_amount', 'far_from_home', 'at_night']) AS rule,
           unnest([alert, h.amount > 50000, km > 500, hour(h.ts) < 5]) AS flags
    FROM (SELECT DISTINCT * FROM score_log) s
    JOIN placed_history h ON s.transaction_id IS NOT DISTINCT FROM h.transaction_id AND s.ts = h.ts
    WHERE fraud_label IN (0, 1)
)
GROUP BY model_version, rule
