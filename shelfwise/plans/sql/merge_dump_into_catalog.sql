-- uses: extract_products, extract_reviews, extract_similar_candidates, dump_segments
WITH added AS (
    SELECT * FROM extract_products
    WHERE product_id NOT IN (SELECT product_id FROM product) AND asin NOT IN (SELECT asin FROM product)
), segments AS (
    SELECT * FROM dump_segments SEMI JOIN added USING (product_id) WHERE kept
), parents AS (
    SELECT category_id, last(parent_id ORDER BY file_no, line_no, path_depth) AS parent_id
    FROM segments WHERE path_depth > 0 GROUP BY category_id
), new_links AS (
    SELECT * FROM extract_similar_candidates SEMI JOIN added USING (product_id)
    WHERE similar_asin IN (SELECT asin FROM product UNION SELECT asin FROM added)
), counts (table_name, rows_before, rows_inserted) AS (
    SELECT 'product', (SELECT count(*) FROM product), count(*) FROM added
    UNION ALL SELECT 'review', (SELECT count(*) FROM review), count(*)
              FROM extract_reviews SEMI JOIN added USING (product_id)
    UNION ALL SELECT 'category', (SELECT count(*) FROM category), count(*)
              FROM (SELECT category_id FROM segments EXCEPT SELECT category_id FROM category)
    UNION ALL SELECT 'category_parent', (SELECT count(*) FROM category_parent), count(*)
              FROM (SELECT * FROM parents WHERE category_id <> parent_id EXCEPT SELECT * FROM category_parent)
    UNION ALL SELECT 'product_category', (SELECT count(*) FROM product_category), count(*)
              FROM (SELECT product_id, category_id FROM segments EXCEPT SELECT * FROM product_category)
    UNION ALL SELECT 'product_similar', (SELECT count(*) FROM product_similar), count(*)
              FROM (SELECT * FROM new_links EXCEPT SELECT * FROM product_similar)
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
