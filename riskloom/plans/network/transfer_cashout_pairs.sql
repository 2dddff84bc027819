WITH payments AS (
    SELECT DISTINCT step, txn_type, amount, name_orig, name_dest,
           round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)), 2) AS rounded
    FROM wallet_txns WHERE step IS NOT NULL AND amount > 0 AND NOT isnan(amount)
)
SELECT t.name_orig AS sender, t.name_dest AS account, c.name_dest AS agent, t.step AS transfer_step,
       c.step AS cashout_step, t.amount AS transfer_amount, c.amount AS cashout_amount
FROM payments t JOIN payments c ON c.name_orig = t.name_dest
WHERE t.txn_type = 'TRANSFER' AND c.txn_type = 'CASH_OUT' AND c.step - t.step BETWEEN 0 AND 24
  AND c.rounded * 10 BETWEEN t.rounded * 9 AND t.rounded * 10
