-- uses: known_reviews
SELECT grain,
       CASE WHEN grain IN ('group_year', 'group') THEN product_group END AS product_group,
       CASE WHEN grain IN ('group_year', 'year') THEN year(review_date)::INTEGER END AS review_year,
       count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (rating >= 4) AS positive_count,
       avg(rating) AS avg_rating
FROM (SELECT *, unnest(['group_year', 'group', 'year', 'all']) AS grain FROM known_reviews)
GROUP BY 1, 2, 3
