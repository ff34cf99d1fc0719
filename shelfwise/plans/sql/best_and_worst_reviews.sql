-- uses: known_reviews
SELECT asin, side,
       (row_number() OVER (
           PARTITION BY product_id, side
           ORDER BY if(side = 'best', -rating, rating), helpful DESC NULLS LAST, review_id))::INTEGER AS place,
       review_id, rating, helpful
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM known_reviews WHERE rating IS NOT NULL)
QUALIFY place <= 5
