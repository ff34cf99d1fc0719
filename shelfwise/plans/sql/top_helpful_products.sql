-- uses: known_reviews
SELECT asin, title, avg(ratio) AS avg_helpful_ratio
FROM known_reviews
GROUP BY product_id, asin, title
ORDER BY round(avg_helpful_ratio, 6) DESC NULLS LAST, asin
LIMIT 10
