SELECT customer_id,
       MAX(CASE WHEN UPPER(bvn) <> 'NULL' THEN bvn END) AS sender_bvn,
       MAX(bvn) AS receiver_bvn
FROM customer_bvn
WHERE bvn IS NOT NULL
GROUP BY customer_id
