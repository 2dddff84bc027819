-- uses: timed_cards
WITH payments AS (
    SELECT card_id, trans_num, ts, max(amt) AS amount
    FROM timed_cards WHERE card_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(amt) GROUP BY ALL
)
SELECT *, count(*) OVER recent AS prior_count, avg(amount) OVER recent AS prior_mean,
       max(amount) OVER recent AS prior_max,
       date_diff('second', max(ts) OVER ever, ts) AS seconds_since_last
FROM payments
WINDOW recent AS (PARTITION BY card_id ORDER BY ts
                  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       ever AS (PARTITION BY card_id ORDER BY ts
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
