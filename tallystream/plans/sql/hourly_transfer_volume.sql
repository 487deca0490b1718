WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT date_trunc('hour', ts) AS window_start, count(*) AS records,
       CAST(sum(CAST(amount AS DECIMAL(38,18))) AS DOUBLE) AS amount, count(DISTINCT from_account) AS senders
FROM t GROUP BY 1
