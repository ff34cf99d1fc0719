-- uses: known_reviews
SELECT category_name, avg(ratio) AS avg_helpful_ratio
FROM known_reviews
JOIN product_category USING (product_id)
JOIN category USING (category_id)
GROUP BY category_name
ORDER BY round(avg_helpful_ratio, 6) DESC NULLS LAST, category_name
LIMIT 5
