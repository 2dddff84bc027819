-- uses: daily_review_queue, merge_updates
WITH picked AS (
    SELECT txn_date, count(*) AS picks, count(*) FILTER (fraud_label = 1) AS confirmed,
           count(*) FILTER (fraud_label = 0) AS false_alarms
    FROM daily_review_queue AS pick
    LEFT JOIN merge_updates AS outcome
        ON (pick.transaction_id, pick.ts) IS NOT DISTINCT FROM (outcome.transaction_id, outcome.ts)
    GROUP BY ALL
), lost AS (
    SELECT CAST(fraud.ts AS DATE) AS txn_date, count(*) AS frauds,
           sum(greatest(fraud.amount, 0)) FILTER (pick.place IS NOT NULL) AS caught_loss,
           list_sum(max(greatest(fraud.amount, 0), 20)) AS best_loss,
           sum(greatest(fraud.amount, 0)) AS total_loss
    FROM merge_updates AS fraud
    LEFT JOIN daily_review_queue AS pick
        ON (pick.transaction_id, pick.ts) IS NOT DISTINCT FROM (fraud.transaction_id, fraud.ts)
    WHERE fraud_label = 1 AND fraud.ts IS NOT NULL
    GROUP BY 1
)
SELECT txn_date, coalesce(picks, 0) AS picks, coalesce(confirmed, 0) AS confirmed,
       coalesce(false_alarms, 0) AS false_alarms,
       coalesce(picks - confirmed - false_alarms, 0) AS unresolved, coalesce(frauds, 0) AS frauds,
       coalesce(caught_loss, 0) AS caught_loss, coalesce(best_loss, 0) AS best_loss,
       coalesce(total_loss, 0) AS total_loss
FROM picked FULL JOIN lost USING (txn_date)
