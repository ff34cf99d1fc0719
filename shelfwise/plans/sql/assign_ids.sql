SELECT 'product_category' AS table_name, row_number() OVER (ORDER BY product_id, category_id) AS row_id,
       product_id AS first_key, category_id::TEXT AS second_key
FROM product_category
UNION ALL
SELECT 'product_similar', row_number() OVER (ORDER BY product_id, similar_asin), product_id, similar_asin
FROM product_similar
UNION ALL
SELECT 'category_parent', row_number() OVER (ORDER BY category_id, parent_id), category_id, parent_id::TEXT
FROM category_parent
