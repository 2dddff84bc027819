WITH scores AS (
    SELECT DISTINCT *, prediction = 1 AND fraud_probability >= 0.75 AS alert FROM score_log
)
SELECT a.model_version AS version_a, b.model_version AS version_b,
       CASE WHEN a.alert AND b.alert THEN 'both' WHEN a.alert THEN 'only_a'
            WHEN b.alert THEN 'only_b' ELSE 'neither' END AS outcome,
       count(*) AS payments, count(*) FILTER (fraud_label = 1) AS frauds,
       count(*) FILTER (fraud_label = 0) AS legit,
       avg(abs(a.fraud_probability - b.fraud_probability)) AS mean_abs_gap
FROM scores a
JOIN scores b ON a.transaction_id IS NOT DISTINCT FROM b.transaction_id AND a.ts = b.ts
             AND a.model_version < b.model_version
LEFT JOIN txn_history h ON a.transaction_id IS NOT DISTINCT FROM h.transaction_id AND a.ts = h.ts
GROUP BY ALL
