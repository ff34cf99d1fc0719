-- uses: dump_review_lines
WITH offered AS (
    SELECT product.product_id, review_date, customer_id, rating, votes, helpful
    FROM dump_review_lines JOIN product USING (asin)
    WHERE kept AND is_valid
    QUALIFY row_number() OVER (
        PARTITION BY product.product_id, review_date, customer_id ORDER BY file_no DESC, line_no DESC) = 1
)
SELECT if(review_id IS NULL, 'inserted', 'updated') AS outcome, review_id AS stored_review_id, offered.*
FROM offered
LEFT JOIN review USING (product_id, review_date, customer_id)
WHERE review.rating IS DISTINCT FROM offered.rating
   OR review.votes IS DISTINCT FROM offered.votes
   OR review.helpful IS DISTINCT FROM offered.helpful
