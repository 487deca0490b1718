WITH t AS (SELECT DISTINCT * FROM transfers),
p AS (SELECT from_account, to_account, sum(CAST(amount AS DECIMAL(38,18))) AS amount, count(*) AS transfers
      FROM t WHERE from_account IS NOT NULL AND to_account IS NOT NULL AND amount IS NOT NULL
            AND lower(from_account) <> 'external' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY from_account ORDER BY amount DESC, to_account) AS rank FROM p)
SELECT from_account, CAST(rank AS INTEGER) AS rank, to_account, CAST(amount AS DOUBLE) AS amount, transfers
FROM r WHERE rank <= 3
