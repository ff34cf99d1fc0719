SELECT request_id, title, product.product_id, product.asin, product_group, sales_rank
FROM lookup_request
LEFT JOIN product USING (title)
WHERE title IS NOT NULL
