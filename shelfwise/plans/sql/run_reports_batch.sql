-- uses: most_helpful_reviews_all, better_selling_links, known_reviews
SELECT asin,
       asin IN (SELECT asin FROM product) AS is_known,
       (SELECT count(*) FROM most_helpful_reviews_all WHERE asin = request.asin) AS q1_rows,
       (SELECT count(*) FROM better_selling_links WHERE asin = request.asin) AS q2_rows,
       (SELECT count(DISTINCT review_date) FROM known_reviews WHERE asin = request.asin) AS q3_rows
FROM (SELECT DISTINCT asin FROM lookup_request WHERE asin IS NOT NULL) request
