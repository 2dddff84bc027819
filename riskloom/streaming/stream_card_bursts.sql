-- uses: timed_cards
WITH payments AS (
    SELECT card_id, trans_num, ts, max(amt) FILTER (NOT isnan(amt)) AS amount
    FROM timed_cards WHERE card_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY card_id ORDER BY ts), ts) AS gap
    FROM payments
), runs AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY card_id ORDER BY ts) AS run FROM gaps
)
SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS payments,
       max(amount) AS max_amount
FROM runs GROUP BY card_id, run HAVING count(*) >= 3
