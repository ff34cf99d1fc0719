SELECT category_id, category_name,
       (row_number() OVER (PARTITION BY category_id ORDER BY sales_rank, asin))::INTEGER AS place, asin, sales_rank
FROM category
JOIN product_category USING (category_id)
JOIN product USING (product_id)
WHERE sales_rank > 0
QUALIFY place <= 10
