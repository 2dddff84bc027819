WITH RECURSIVE transfers AS (
    SELECT name_orig, name_dest FROM wallet_txns
    WHERE txn_type = 'TRANSFER' AND is_fraud = 1 AND name_orig <> name_dest
), links(account, partner) AS (
    SELECT DISTINCT * FROM (FROM transfers UNION ALL SELECT name_dest, name_orig FROM transfers)
), connected(account, other) AS (
    SELECT account, account FROM links
    UNION
    SELECT connected.account, partner FROM connected JOIN links ON links.account = connected.other
)
SELECT account, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.account = connected.account) AS partners
FROM connected GROUP BY account
