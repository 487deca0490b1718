WITH t AS (SELECT DISTINCT * FROM transfers WHERE status = 'RETRY_BALANCE_NOT_ENOUGH'),
n AS (SELECT *, CAST(CASE WHEN retried_times % 2 = 0 THEN retried_times + 2 ELSE retried_times + 1 END AS INTEGER) AS nc FROM t)
SELECT tx_id, "partition", "offset", nc AS retried_times, CASE WHEN nc >= 20 THEN 'dead_letter' ELSE 'resubmit' END AS action FROM n
