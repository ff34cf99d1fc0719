-- uses: known_reviews
SELECT category_id, category_name, count(*) AS product_count, avg(score) AS avg_helpful_ratio
FROM (SELECT product_id, avg(ratio) AS score FROM known_reviews WHERE ratio IS NOT NULL GROUP BY ALL)
JOIN product_category USING (product_id)
JOIN category USING (category_id)
GROUP BY ALL
