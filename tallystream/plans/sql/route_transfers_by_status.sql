SELECT tx_id, "partition", "offset",
       CASE WHEN status = 'FULFILLED' THEN 'completed' WHEN status IN ('DEBIT_SUCCESS', 'CREATED') THEN 'raw' ELSE 'retry' END AS route,
       CASE WHEN status = 'DEBIT_SUCCESS' THEN to_account ELSE from_account END AS route_key
FROM (SELECT DISTINCT * FROM transfers)
