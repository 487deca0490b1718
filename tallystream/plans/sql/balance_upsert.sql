WITH {legs}
SELECT account, CAST(sum(amount) AS DOUBLE) AS balance, bool_or(ts >= '2026-03-16 00:00:00+00') AS touched FROM legs GROUP BY account
