-- uses: valid_events
SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_count, count(event_id) AS new_count
FROM (
    SELECT product_id, rating, event_id FROM valid_events UNION ALL SELECT product_id, rating, NULL FROM review
)
GROUP BY product_id
