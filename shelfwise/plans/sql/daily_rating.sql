-- uses: known_reviews
SELECT review_date, avg(rating) AS avg_rating FROM known_reviews WHERE asin = '0000000078' GROUP BY ALL ORDER BY ALL
