WITH RECURSIVE edges AS (
    SELECT name_orig, name_dest, count(*) FILTER (is_fraud = 1) > 0 AS fraudulent,
           count(*) OVER (PARTITION BY name_orig) AS degree
    FROM wallet_txns WHERE name_orig <> name_dest GROUP BY name_orig, name_dest
), accounts AS (
    SELECT account, bool_or(fraudulent) AS is_seed,
           if(is_seed, 1 / count(*) FILTER (bool_or(fraudulent)) OVER (), 0) AS seed_share
    FROM (SELECT name_dest AS account, fraudulent FROM edges
          UNION SELECT name_orig, false FROM edges)
    GROUP BY account
), walk(iteration, account, risk) AS (
    SELECT 0, account, seed_share FROM accounts
    UNION ALL
    SELECT iteration, account, received + (1 - sum(received) OVER ()) * seed_share
    FROM (
        SELECT (SELECT max(iteration) + 1 FROM walk) AS iteration, accounts.account, seed_share,
               coalesce(sum(0.85 * walk.risk / degree), 0) AS received
        FROM accounts LEFT JOIN edges ON name_dest = accounts.account
        LEFT JOIN walk ON walk.account = name_orig
        GROUP BY accounts.account, seed_share
    ) WHERE iteration <= 20
)
SELECT account, is_seed, risk FROM walk JOIN accounts USING (account) WHERE iteration = 20
