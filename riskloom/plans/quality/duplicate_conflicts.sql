-- uses: filled_feeds
SELECT transaction_id, ts, count(*) AS n_rows,
       count(DISTINCT (amount, transaction_type, fraud_label, source_tag,
                       lat, lon, merch_lat, merch_long)) AS n_variants,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT fraud_label) FILTER (fraud_label IN (0, 1)) = 2 AS label_conflict
FROM filled_feeds GROUP BY transaction_id, ts HAVING count(*) > 1
