WITH r AS (SELECT DISTINCT * FROM raw_records),
s AS (SELECT topic, "partition", min("offset") AS reset FROM r
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY ALL)
SELECT r.topic, count(*) FILTER (WHERE s.reset IS NOT NULL AND r."offset" >= s.reset) AS records, count(*) AS total
FROM r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition" GROUP BY r.topic
