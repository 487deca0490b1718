SELECT topic, "partition", "offset", "timestamp", "key", "value"
FROM (SELECT DISTINCT * FROM raw_records) WHERE "offset" >= 100
