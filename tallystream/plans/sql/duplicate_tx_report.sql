WITH t AS (SELECT DISTINCT * FROM transfers),
g AS (SELECT tx_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
             count(DISTINCT (from_account, to_account, amount, instant, status, retried_times)) = 1 AS agree,
             arg_min_null(amount, (ts, "partition", "offset")) AS first_amount
      FROM t GROUP BY tx_id HAVING count(*) >= 2)
SELECT tx_id, records, first_ts, last_ts, agree,
       CAST((records - 1) * CAST(first_amount AS DECIMAL(38,18)) AS DOUBLE) AS overpaid FROM g
