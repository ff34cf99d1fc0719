WITH cells AS (
    SELECT 'product' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM product) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'review', *
    FROM (SELECT COLUMNS(*)::TEXT FROM review) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'category', *
    FROM (SELECT COLUMNS(*)::TEXT FROM category) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'category_parent', *
    FROM (SELECT COLUMNS(*)::TEXT FROM category_parent) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'product_category', *
    FROM (SELECT COLUMNS(*)::TEXT FROM product_category) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'product_similar', *
    FROM (SELECT COLUMNS(*)::TEXT FROM product_similar) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), layout (table_name, column_name) AS (
    SELECT 'product', unnest(['product_id', 'asin', 'title', 'product_group', 'sales_rank', 'active'])
    UNION ALL SELECT 'review',
                     unnest(['review_id', 'product_id', 'review_date', 'customer_id', 'rating', 'votes', 'helpful'])
    UNION ALL SELECT 'category', unnest(['category_id', 'category_name'])
    UNION ALL SELECT 'category_parent', unnest(['category_id', 'parent_id'])
    UNION ALL SELECT 'product_category', unnest(['product_id', 'category_id'])
    UNION ALL SELECT 'product_similar', unnest(['product_id', 'similar_asin'])
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM layout
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
