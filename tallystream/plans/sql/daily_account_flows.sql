WITH {legs}
SELECT account, CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS inflow,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) - coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS net,
       count(*) AS legs
FROM legs GROUP BY ALL
