WITH payments AS (
    SELECT DISTINCT *,
           coalesce(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)), 2) * 100, 0)
               AS cents
    FROM wallet_txns WHERE step IS NOT NULL AND name_dest IS NOT NULL
)
SELECT DISTINCT name_dest, step, count(*) OVER last_day AS payments_24h,
       count(DISTINCT name_orig) OVER last_day AS senders_24h,
       CAST(sum(cents) OVER last_day AS BIGINT) AS cents_24h
FROM payments WINDOW last_day AS (PARTITION BY name_dest ORDER BY step RANGE 23 PRECEDING)
