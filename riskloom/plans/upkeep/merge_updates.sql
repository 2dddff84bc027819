WITH deciding AS (
    SELECT * FROM txn_updates
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, ts ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, received_at, change_kind, memo), update_id AS last_update_id
FROM deciding WHERE change_kind <> 'void'
UNION ALL BY NAME
SELECT h.* FROM txn_history h
ANTI JOIN deciding d ON h.transaction_id = d.transaction_id AND h.ts IS NOT DISTINCT FROM d.ts
