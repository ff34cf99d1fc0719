-- uses: valid_events
SELECT DISTINCT event_id,
       CASE WHEN event_id NOT IN (SELECT event_id FROM valid_events) THEN 'invalid'
            WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'unknown_product'
            ELSE 'loaded' END AS outcome,
       product_id, posted_at::DATE AS review_date, customer_id, rating, votes, helpful
FROM review_feed
