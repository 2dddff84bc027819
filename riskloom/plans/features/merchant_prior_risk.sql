-- uses: timed_cards
WITH payments AS (
    SELECT merchant, trans_num, ts, CAST(ts AS DATE) AS txn_date, max(is_fraud) AS fraud
    FROM timed_cards
    WHERE merchant IS NOT NULL AND ts IS NOT NULL AND is_fraud IN (0, 1) GROUP BY ALL
), priors AS (
    SELECT DISTINCT merchant, txn_date, count(*) OVER own AS prior_payments,
           CAST(coalesce(sum(fraud) OVER own, 0) AS BIGINT) AS prior_frauds,
           coalesce(avg(fraud) OVER everyone, 0) AS base_rate
    FROM payments
    WINDOW own AS (PARTITION BY merchant ORDER BY txn_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           everyone AS (ORDER BY txn_date
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, (prior_frauds + 20 * base_rate) / (prior_payments + 20) AS risk FROM priors
