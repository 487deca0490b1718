WITH {legs},
r AS (SELECT *, sum(amount) OVER (PARTITION BY account ORDER BY ts, "partition", "offset", leg_order
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM legs)
SELECT account, min(ts) AS first_negative_ts, CAST(min(after) AS DOUBLE) AS min_balance, count(*) AS negative_legs
FROM r WHERE after < 0 GROUP BY account
