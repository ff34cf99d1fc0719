-- uses: merge_recrawled_reviews, extract_products, extract_reviews, extract_product_categories
-- uses: extract_similar_candidates, latest_uploads, valid_events
WITH added AS (
    SELECT * FROM extract_products
    WHERE product_id NOT IN (SELECT product_id FROM product) AND asin NOT IN (SELECT asin FROM product)
), merged AS (
    SELECT * FROM product UNION ALL SELECT * FROM added
), accepted AS (
    SELECT * FROM latest_uploads offer
    WHERE NOT EXISTS (SELECT 1 FROM merged WHERE asin = offer.asin AND product_id <> offer.product_id)
      AND (asin IN (SELECT asin FROM merged)
           OR NOT EXISTS (SELECT 1 FROM latest_uploads WHERE asin = offer.asin AND product_id < offer.product_id))
), products AS (
    SELECT * FROM accepted UNION ALL SELECT * FROM merged ANTI JOIN accepted USING (product_id)
), reviews AS (
    SELECT product_id, rating, votes FROM review ANTI JOIN merge_recrawled_reviews ON stored_review_id = review_id
    UNION ALL SELECT product_id, rating, votes FROM merge_recrawled_reviews
    UNION ALL SELECT product_id, rating, votes FROM extract_reviews SEMI JOIN added USING (product_id)
    UNION ALL SELECT product_id, rating, votes FROM valid_events
), categories AS (
    SELECT * FROM product_category UNION SELECT * FROM extract_product_categories SEMI JOIN added USING (product_id)
), listed AS (
    SELECT * FROM product_similar
    UNION SELECT * FROM extract_similar_candidates SEMI JOIN added USING (product_id)
          WHERE similar_asin IN (SELECT asin FROM merged)
)
SELECT *,
       (SELECT count(*) FROM reviews WHERE product_id = p.product_id) AS review_count,
       (SELECT coalesce(sum(votes), 0)::BIGINT FROM reviews WHERE product_id = p.product_id) AS vote_count,
       (SELECT avg(rating) FROM reviews WHERE product_id = p.product_id) AS avg_rating,
       (SELECT count(*) FROM categories WHERE product_id = p.product_id) AS category_count,
       (SELECT count(*) FROM listed
        WHERE product_id = p.product_id AND similar_asin IN (SELECT asin FROM products)) AS similar_count
FROM products p
