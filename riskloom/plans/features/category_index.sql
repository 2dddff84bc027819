WITH counts AS (
    SELECT transaction_type, count(*) AS payments FROM txn_history GROUP BY ALL
    UNION ALL SELECT NULL, 0
)
SELECT transaction_type,
       CAST(row_number() OVER (ORDER BY payments DESC, transaction_type) - 1 AS INTEGER)
           AS type_index,
       payments
FROM counts
