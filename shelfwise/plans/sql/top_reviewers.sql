-- uses: reviews_per_customer_and_group
SELECT * FROM reviews_per_customer_and_group ORDER BY review_count DESC, customer_id, product_group NULLS LAST LIMIT 10
