-- How many reviews each customer wrote in each product group.
-- uses: known_reviews
SELECT customer_id, product_group, count(*) AS review_count FROM known_reviews GROUP BY ALL
