-- Columns that are never null and ids that are unique in stored tables are not checked again here.
WITH valid_products AS (
    SELECT * FROM product WHERE length(asin) <= 20
), products AS (
    SELECT min(product_id) AS product_id, asin FROM valid_products GROUP BY asin
), judged (table_name, identity, is_valid, is_attached) AS (
    SELECT 'product', asin, length(asin) <= 20, true FROM product
    UNION ALL SELECT 'review', review_id::VARCHAR, length(customer_id) <= 255 AND coalesce(rating, 1) BETWEEN 1 AND 5,
                     product_id IN (SELECT product_id FROM products) FROM review
    UNION ALL SELECT 'category', category_id::VARCHAR, true, true FROM category
    UNION ALL SELECT 'category_parent', concat(category_id, ' ', parent_id), category_id <> parent_id,
                     category_id IN (SELECT category_id FROM category)
                         AND parent_id IN (SELECT category_id FROM category) FROM category_parent
    UNION ALL SELECT 'product_category', concat(product_id, ' ', category_id), true,
                     product_id IN (SELECT product_id FROM products)
                         AND category_id IN (SELECT category_id FROM category) FROM product_category
    UNION ALL SELECT 'product_similar', concat(product_id, ' ', similar_asin), length(similar_asin) <= 20,
                     product_id IN (SELECT product_id FROM products)
                         AND similar_asin IN (SELECT asin FROM products) FROM product_similar
)
SELECT table_name,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid) - count(DISTINCT identity) FILTER (is_valid) AS repeated_rows,
       count(DISTINCT identity) FILTER (is_valid AND NOT is_attached) AS dangling_rows,
       count(DISTINCT identity) FILTER (is_valid AND is_attached) AS kept_rows
FROM unnest(['product', 'review', 'category', 'category_parent', 'product_category', 'product_similar']) t (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
