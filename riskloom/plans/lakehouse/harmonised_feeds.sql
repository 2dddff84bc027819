-- uses: timed_cards
SELECT trans_num AS transaction_id, ts, amt AS amount, category AS transaction_type,
       is_fraud AS fraud_label, 'kaggle_primary' AS source_tag, lat, lon, merch_lat, merch_long
FROM timed_cards
UNION ALL BY NAME
-- These ids stand in for the generated ones, whose form is open.
SELECT 'anon-' || row_number() OVER () AS transaction_id,
       TIMESTAMP '2019-01-01' + to_seconds(CAST(trunc(time_sec) AS BIGINT)) AS ts, amount,
       'CREDIT_CARD' AS transaction_type, class_label AS fraud_label, 'ulb_benchmark' AS source_tag
FROM anon_txns
UNION ALL BY NAME
SELECT step || name_orig AS transaction_id, TIMESTAMP '2019-01-01' + to_hours(step) AS ts, amount,
       txn_type AS transaction_type, is_fraud AS fraud_label, 'paysim' AS source_tag
FROM wallet_txns
