-- uses: filled_feeds
SELECT *, CAST(amount > 50000 AS INTEGER) AS is_outlier
FROM filled_feeds
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, ts
    ORDER BY fraud_label DESC NULLS LAST, amount DESC, transaction_type DESC, source_tag DESC,
             lat DESC NULLS LAST, lon DESC NULLS LAST,
             merch_lat DESC NULLS LAST, merch_long DESC NULLS LAST
) = 1
