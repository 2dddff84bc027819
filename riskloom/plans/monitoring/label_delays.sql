WITH firsts AS (
    SELECT source_tag, transaction_id, ts, min(received_at) AS received_at
    FROM txn_updates WHERE change_kind = 'chargeback' AND ts IS NOT NULL GROUP BY ALL
)
SELECT source_tag, days, count(*) FILTER (received_at <= ts + to_days(days)) AS known,
       count(*) AS chargebacks, known / chargebacks AS known_share
FROM (SELECT *, unnest([1, 7, 14, 30, 60, 90]) AS days FROM firsts)
GROUP BY source_tag, days
