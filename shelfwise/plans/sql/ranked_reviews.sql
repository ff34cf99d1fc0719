-- Every known product's reviews, ranked by helpful votes and then by higher and by lower rating.
-- uses: known_reviews
SELECT *,
       rank() OVER (PARTITION BY product_id ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST) AS rank_high,
       rank() OVER (PARTITION BY product_id ORDER BY helpful DESC NULLS FIRST, rating ASC NULLS LAST) AS rank_low
FROM known_reviews
