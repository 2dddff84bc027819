-- uses: harmonised_feeds
SELECT * REPLACE (if(amount IS NULL OR isnan(amount), 0, amount) AS amount,
                  coalesce(transaction_type, 'UNKNOWN') AS transaction_type)
FROM harmonised_feeds
