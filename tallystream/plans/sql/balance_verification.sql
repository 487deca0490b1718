WITH {legs},
l AS (SELECT account, sum(amount) AS moved FROM legs GROUP BY account),
o AS (SELECT account, sum(CAST(opening_amount AS DECIMAL(38, 6))) AS opened FROM accounts GROUP BY account)
SELECT account, CAST(coalesce(opened, 0) AS DOUBLE) AS expected, CAST(coalesce(opened, 0) + moved AS DOUBLE) AS actual, CAST(moved AS DOUBLE) AS difference
FROM l LEFT JOIN o USING (account) WHERE abs(moved) > 0.000001 ORDER BY lower(account), account
