WITH RECURSIVE transfers AS (
    SELECT * FROM wallet_txns
    WHERE txn_type = 'TRANSFER' AND step IS NOT NULL AND name_orig <> name_dest
), arrivals(account, step, hops) USING KEY (account, step) AS (
    SELECT DISTINCT name_dest, step, 1 FROM transfers WHERE is_fraud = 1
    UNION ALL
    SELECT DISTINCT t.name_dest, t.step, a.hops + 1
    FROM arrivals a JOIN transfers t ON t.name_orig = a.account AND t.step - a.step BETWEEN 0 AND 24
    ANTI JOIN recurring.arrivals known ON known.account = t.name_dest AND known.step = t.step
)
SELECT account, min(step) AS first_step, min(hops) AS min_hops FROM arrivals GROUP BY account
