SELECT customer_id, COUNT(DISTINCT bvn) AS bvn_count, MAX(bvn) AS chosen_bvn,
       MIN(bvn) AS other_bvn
FROM customer_bvn
WHERE bvn IS NOT NULL AND UPPER(bvn) <> 'NULL'
GROUP BY customer_id
HAVING COUNT(DISTINCT bvn) >= 2
