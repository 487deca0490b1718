WITH {legs}
SELECT CAST("partition" % 3 AS INTEGER) AS shard, account, CAST(sum(amount) AS DOUBLE) AS balance
FROM legs GROUP BY ALL
