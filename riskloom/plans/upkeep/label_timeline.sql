WITH states AS (
    SELECT DISTINCT transaction_id, ts, received_at, update_id, change_kind = 'void' AS is_void,
           if(change_kind = 'void', NULL, fraud_label) AS fraud_label
    FROM txn_updates
    UNION ALL BY NAME
    SELECT h.transaction_id, h.ts, false AS is_void, h.fraud_label FROM txn_history h
    SEMI JOIN txn_updates u
           ON h.transaction_id = u.transaction_id AND h.ts IS NOT DISTINCT FROM u.ts
), turns AS (
    SELECT * FROM states
    WINDOW payment AS (PARTITION BY transaction_id, ts ORDER BY received_at NULLS FIRST, update_id)
    QUALIFY lag(is_void) OVER payment IS DISTINCT FROM is_void
         OR lag(fraud_label) OVER payment IS DISTINCT FROM fraud_label
)
SELECT transaction_id, ts, CAST(row_number() OVER remaining AS INTEGER) AS state_no, fraud_label,
       is_void, received_at AS valid_from, lead(received_at) OVER remaining AS valid_to
FROM turns
WINDOW remaining AS (PARTITION BY transaction_id, ts ORDER BY received_at NULLS FIRST, update_id)
