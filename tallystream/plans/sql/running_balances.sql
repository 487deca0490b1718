WITH {legs},
r AS (SELECT *, sum(amount) OVER (PARTITION BY account ORDER BY ts, "partition", "offset", leg_order
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM legs)
SELECT account, tx_id, "partition", "offset", leg, ts, CAST(amount AS DOUBLE) AS amount,
       CAST(after - amount AS DOUBLE) AS balance_before, CAST(after AS DOUBLE) AS balance_after FROM r
