-- uses: extract_products
WITH compared AS (
    SELECT asin,
           unnest(['product_id', 'title', 'product_group', 'sales_rank', 'active']) AS field_name,
           unnest([p.product_id::TEXT, p.title, p.product_group, p.sales_rank::TEXT, p.active::TEXT]) AS old_value,
           unnest([c.product_id::TEXT, c.title, c.product_group, c.sales_rank::TEXT, c.active::TEXT]) AS new_value
    FROM extract_products c
    JOIN product p USING (asin)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT asin, 'new_product', NULL, product_id::TEXT FROM extract_products WHERE asin NOT IN (SELECT asin FROM product)
