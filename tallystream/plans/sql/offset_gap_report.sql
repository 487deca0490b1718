WITH per AS (SELECT topic, "partition", "offset", count(*) AS n FROM raw_records GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, CAST(sum(n - 1) AS BIGINT) AS redelivered
FROM per GROUP BY ALL
