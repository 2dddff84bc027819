SELECT transaction_type, count(*) AS payments, sum(amount) AS volume,
       CAST(row_number() OVER (ORDER BY round(sum(amount), 2) DESC, transaction_type) AS INTEGER)
           AS place
FROM txn_history GROUP BY transaction_type
