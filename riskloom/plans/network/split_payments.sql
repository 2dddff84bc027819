WITH pieces AS (
    SELECT DISTINCT * FROM wallet_txns
    WHERE step IS NOT NULL AND name_orig IS NOT NULL AND txn_type IN ('TRANSFER', 'CASH_OUT')
      AND amount > 0 AND amount <= 50000
)
SELECT DISTINCT name_orig, step,
       count(*) OVER last_day AS payments_24h,
       count(*) FILTER (is_fraud = 1) OVER last_day AS frauds_24h,
       CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 20)), 2) * 100) OVER last_day
            AS BIGINT) AS cents_24h
FROM pieces
WINDOW last_day AS (PARTITION BY name_orig ORDER BY step RANGE 23 PRECEDING)
QUALIFY cents_24h > 5000000
