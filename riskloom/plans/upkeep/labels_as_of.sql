-- uses: merge_updates
SELECT known.transaction_id, known.ts, known.source_tag, known.amount,
       known.fraud_label AS label_then, today.fraud_label AS label_now,
       today.source_tag IS NULL AS voided_since
FROM (
    SELECT * FROM (
        SELECT *, 'booked' AS change_kind FROM txn_history
        UNION ALL BY NAME
        SELECT * FROM txn_updates WHERE received_at < TIMESTAMP '2018-12-01'
    )
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, ts ORDER BY received_at DESC NULLS LAST, update_id DESC) = 1
) known
LEFT JOIN merge_updates today
       ON known.transaction_id IS NOT DISTINCT FROM today.transaction_id AND known.ts = today.ts
WHERE known.ts < TIMESTAMP '2018-12-01' AND change_kind <> 'void'
