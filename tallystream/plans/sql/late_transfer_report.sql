WITH t AS (SELECT DISTINCT * FROM transfers WHERE instant IS NOT NULL),
l AS (SELECT *, CAST(floor((epoch_us(ts) - epoch_us(instant)) / 1000000.0) AS BIGINT) AS lag FROM t)
SELECT tx_id, "partition", "offset", lag, CASE WHEN lag < 0 THEN 'ahead' ELSE 'late' END AS kind
FROM l WHERE lag > 3600 OR lag < 0
