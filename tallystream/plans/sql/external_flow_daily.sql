WITH t AS (SELECT DISTINCT *, coalesce(lower(from_account) = 'external', false) AS fe,
                  coalesce(lower(to_account) = 'external', false) AS te FROM transfers WHERE amount IS NOT NULL),
f AS (SELECT *, CAST(amount AS DECIMAL(38,18)) AS a FROM t WHERE (fe AND NOT te) OR (te AND NOT fe))
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(coalesce(sum(a) FILTER (WHERE fe), 0) AS DOUBLE) AS inflow,
       CAST(coalesce(sum(a) FILTER (WHERE te), 0) AS DOUBLE) AS outflow,
       CAST(coalesce(sum(a) FILTER (WHERE fe), 0) - coalesce(sum(a) FILTER (WHERE te), 0) AS DOUBLE) AS net,
       count(*) FILTER (WHERE fe) AS deposits, count(*) FILTER (WHERE te) AS withdrawals
FROM f GROUP BY 1
