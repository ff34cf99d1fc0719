SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_count FROM review GROUP BY ALL
