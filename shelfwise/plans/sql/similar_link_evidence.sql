-- uses: links, audiences
WITH common_categories AS (
    SELECT src, dst, count(DISTINCT a.category_id) AS n
    FROM links
    JOIN product_category a ON a.product_id = src
    JOIN product_category b ON b.product_id = dst AND b.category_id = a.category_id
    GROUP BY ALL
), common_customers AS (
    SELECT a.product_id AS src, b.product_id AS dst, count(*) AS n
    FROM audiences a JOIN audiences b USING (customer_id)
    GROUP BY ALL
), category_counts AS (
    SELECT product_id, count(DISTINCT category_id) AS n FROM product_category GROUP BY ALL
)
SELECT DISTINCT src AS product_id, dst AS similar_id,
       EXISTS (SELECT 1 FROM links back WHERE back.src = links.dst AND back.dst = links.src) AS is_mutual,
       coalesce(common_categories.n, 0) AS shared_categories,
       shared_categories / nullif(coalesce(a.n, 0) + coalesce(b.n, 0) - shared_categories, 0) AS category_jaccard,
       coalesce(common_customers.n, 0) AS shared_customers
FROM links
LEFT JOIN common_categories USING (src, dst)
LEFT JOIN common_customers USING (src, dst)
LEFT JOIN category_counts a ON a.product_id = src
LEFT JOIN category_counts b ON b.product_id = dst
