WITH t AS (SELECT DISTINCT * FROM transfers),
s AS (SELECT account, sum(CAST(opening_amount AS DECIMAL(38,18))) AS balance FROM accounts
      WHERE opening_amount IS NOT NULL GROUP BY account)
SELECT tx_id, "partition", "offset",
       coalesce(from_account IS NOT NULL AND amount IS NOT NULL
                AND (lower(from_account) = 'external' OR coalesce(s.balance >= CAST(amount AS DECIMAL(38,18)), false)), false) AS passes
FROM t LEFT JOIN s ON t.from_account = s.account
