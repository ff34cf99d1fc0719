WITH dangling (rule_name, missing_value) AS (
    SELECT 'review.product_id', product_id::TEXT FROM review ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'product_similar.product_id', product_id::TEXT
              FROM product_similar ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'product_similar.similar_asin', similar_asin
              FROM product_similar ANTI JOIN product ON asin = similar_asin
    UNION ALL SELECT 'product_category.product_id', product_id::TEXT
              FROM product_category ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'product_category.category_id', category_id::TEXT
              FROM product_category ANTI JOIN category USING (category_id)
    UNION ALL SELECT 'category_parent.category_id', category_id::TEXT
              FROM category_parent ANTI JOIN category USING (category_id)
    UNION ALL SELECT 'category_parent.parent_id', parent_id::TEXT
              FROM category_parent ANTI JOIN category ON category.category_id = parent_id
)
SELECT rule_name, missing_value, count(*) AS row_count FROM dangling GROUP BY ALL
