-- uses: valid_events
SELECT product_group,
       (row_number() OVER (PARTITION BY product_group ORDER BY count(*) DESC, customer_id))::INTEGER AS place,
       customer_id, count(*) AS review_count
FROM valid_events
JOIN product USING (product_id)
GROUP BY product_group, customer_id
QUALIFY place <= 10
