WITH gaps AS (
    SELECT *,
           round(TRY_CAST(CAST(new_balance AS VARCHAR) AS DECIMAL(36, 18)), 2)
           - round(TRY_CAST(CAST(old_balance AS VARCHAR) AS DECIMAL(36, 18)), 2)
           - round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(36, 18)), 2)
             * if(txn_type = 'CASH_IN', 1, -1) AS gap
    FROM wallet_txns
)
SELECT txn_type,
       CASE WHEN gap IS NULL THEN 'unknown' WHEN gap = 0 THEN 'adds_up'
            WHEN new_balance = 0 AND gap > 0 THEN 'emptied' ELSE 'mismatch' END AS finding,
       count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds,
       avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate,
       CAST(sum(abs(gap)) * 100 AS BIGINT) AS gap_cents
FROM gaps GROUP BY ALL
