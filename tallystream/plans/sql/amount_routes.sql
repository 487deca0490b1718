SELECT "partition", "offset",
       CASE WHEN "value" IS NULL OR octet_length("value") <> 8 THEN 'decode_dlt'
            WHEN suffix(decode("key"), '2') THEN 'business_dlt' ELSE 'clean' END AS route,
       CASE WHEN "value" IS NOT NULL AND octet_length("value") = 8 AND suffix(decode("key"), '2') THEN 3 ELSE 1 END AS attempts
FROM (SELECT DISTINCT * FROM raw_records WHERE topic = 'bank-amounts')
