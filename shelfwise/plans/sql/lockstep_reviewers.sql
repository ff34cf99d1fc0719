SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(DISTINCT product_id) AS shared_products,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM review a
JOIN review b USING (product_id, review_date, rating)
WHERE a.customer_id < b.customer_id AND 'GUEST' NOT IN (a.customer_id, b.customer_id)
GROUP BY ALL
HAVING shared_products >= 3
