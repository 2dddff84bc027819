SELECT name_dest, count(*) AS estimated_rows,
       (SELECT count(name_dest) FROM wallet_txns) AS total_rows
FROM wallet_txns WHERE name_dest IS NOT NULL
GROUP BY name_dest HAVING count(*) * 1000 >= (SELECT count(name_dest) FROM wallet_txns)
