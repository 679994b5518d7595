SELECT k.asset, CAST(count(s.served_path) AS BIGINT) AS request_count
FROM keys k
LEFT JOIN successes s ON s.served_path = k.asset AND CAST(timezone('UTC', s.ts) AS DATE) = DATE '2025-07-15'
GROUP BY k.asset
