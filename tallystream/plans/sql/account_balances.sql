WITH {legs}
SELECT account, CAST(sum(amount) AS DOUBLE) AS balance FROM legs GROUP BY account
