-- shared: kept ledger legs of the de-duplicated transfer log
t AS (SELECT DISTINCT * FROM transfers),
all_legs AS (
  SELECT tx_id, "partition", "offset", ts, 'debit' AS leg, 0 AS leg_order, from_account AS account,
         -CAST(amount AS DECIMAL(38,18)) AS amount
  FROM t WHERE amount IS NOT NULL
  UNION ALL
  SELECT tx_id, "partition", "offset", ts, 'credit', 1, to_account, CAST(amount AS DECIMAL(38,18))
  FROM t WHERE amount IS NOT NULL),
legs AS (SELECT * FROM all_legs WHERE account IS NOT NULL AND lower(account) <> 'external')
