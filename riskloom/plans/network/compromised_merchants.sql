-- uses: timed_cards
WITH visits AS (
    SELECT merchant, card_id, is_fraud, CAST(ts AS DATE) AS day,
           min(day) FILTER (is_fraud = 1) OVER (PARTITION BY card_id) AS first_fraud
    FROM timed_cards WHERE card_id IS NOT NULL AND ts IS NOT NULL
), merchants AS (
    SELECT merchant, count(DISTINCT card_id) AS cards,
           count(DISTINCT card_id) FILTER (first_fraud - day BETWEEN 1 AND 30) AS defrauded_cards
    FROM visits WHERE is_fraud = 0 AND merchant IS NOT NULL GROUP BY merchant
)
SELECT *, defrauded_cards / cards
          / nullif(sum(defrauded_cards) OVER () / sum(cards) OVER (), 0) AS lift
FROM merchants
