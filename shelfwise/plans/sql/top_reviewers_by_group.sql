-- uses: reviews_per_customer_and_group
SELECT product_group,
       (row_number() OVER (PARTITION BY product_group ORDER BY review_count DESC, customer_id))::INTEGER AS place,
       customer_id, review_count
FROM reviews_per_customer_and_group
QUALIFY place <= 10
