-- uses: category_ancestors
WITH members (top_id, category_id) AS (
    SELECT ancestor_id, category_id FROM category_ancestors UNION SELECT category_id, category_id FROM category
), products AS (
    SELECT top_id, product_id, bool_or(top_id = category_id) AS linked
    FROM members JOIN product_category USING (category_id) SEMI JOIN product USING (product_id)
    GROUP BY top_id, product_id
)
SELECT category_id, subtree_size, count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (NOT linked) AS unlinked_count,
       count(review_id) AS review_count, avg(rating) AS avg_rating
FROM category
JOIN (SELECT top_id AS category_id, count(*) AS subtree_size FROM members GROUP BY top_id) USING (category_id)
LEFT JOIN products ON top_id = category_id
LEFT JOIN review USING (product_id)
GROUP BY category_id, subtree_size
