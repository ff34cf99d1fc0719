-- uses: valid_events
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER AS place,
       product_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM (SELECT *, posted_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM valid_events)
GROUP BY window_start, product_id
QUALIFY place <= 10
