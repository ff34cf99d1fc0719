-- uses: known_reviews, reviews_per_customer_and_group
WITH favourites AS (
    SELECT customer_id, first(product_group ORDER BY review_count DESC, product_group) AS top_group
    FROM reviews_per_customer_and_group
    WHERE product_group IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       min(review_date) AS first_date, max(review_date) AS last_date, avg(rating) AS avg_rating,
       avg(product_rating) FILTER (rating IS NOT NULL) AS peer_rating, avg(ratio) AS avg_helpful_ratio, top_group
FROM (SELECT *, avg(rating) OVER (PARTITION BY product_id) AS product_rating FROM known_reviews)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_group
