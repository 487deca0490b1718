SELECT CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS position,
       "partition", "offset", "timestamp", "key", "value"
FROM (SELECT DISTINCT * FROM raw_records WHERE topic = 'bank-transfers')
ORDER BY "timestamp", "partition", "offset" LIMIT 3
