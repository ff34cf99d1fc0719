-- uses: known_reviews
SELECT product_group,
       (row_number() OVER (
           PARTITION BY product_group ORDER BY round(avg(ratio), 6) DESC, count(*) DESC, asin))::INTEGER AS place,
       asin, count(*) AS review_count, avg(ratio) AS avg_helpful_ratio
FROM known_reviews
WHERE rating >= 4 AND ratio IS NOT NULL
GROUP BY product_group, product_id, asin
QUALIFY place <= 10
