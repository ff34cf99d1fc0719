WITH categories AS (
    SELECT product_id, string_agg(category_id, ',' ORDER BY category_id) AS listed
    FROM product_category SEMI JOIN category USING (category_id)
    GROUP BY ALL
), alternatives AS (
    SELECT product_id, string_agg(similar_asin, ',' ORDER BY similar_asin) AS listed
    FROM product_similar SEMI JOIN product ON asin = similar_asin
    GROUP BY ALL
), reviews AS (
    SELECT product_id, count(*) AS n, avg(rating) AS avg_rating,
           array_to_string(list(review_id ORDER BY helpful DESC NULLS LAST, review_id)[:5], ',') AS listed
    FROM review
    GROUP BY ALL
)
SELECT product_id, asin, title, coalesce(categories.listed, '') AS category_ids,
       coalesce(alternatives.listed, '') AS similar_asins, coalesce(reviews.listed, '') AS top_review_ids,
       coalesce(n, 0) AS review_count, avg_rating
FROM product
LEFT JOIN categories USING (product_id)
LEFT JOIN alternatives USING (product_id)
LEFT JOIN reviews USING (product_id)
