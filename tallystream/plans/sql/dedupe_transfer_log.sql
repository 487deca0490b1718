SELECT tx_id, from_account, to_account, amount, instant, status, retried_times, "partition", "offset", ts
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM transfers)
