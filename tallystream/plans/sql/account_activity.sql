WITH t AS (SELECT DISTINCT * FROM transfers),
sides AS (
  SELECT from_account AS account, to_account AS other, ts, 1 AS sent, 0 AS received FROM t
  UNION ALL SELECT to_account, from_account, ts, 0, 1 FROM t)
SELECT account, min(ts) AS first_seen, max(ts) AS last_seen, CAST(sum(sent) AS BIGINT) AS sent,
       CAST(sum(received) AS BIGINT) AS received, count(DISTINCT other) AS counterparties
FROM sides WHERE account IS NOT NULL AND lower(account) <> 'external' GROUP BY account
