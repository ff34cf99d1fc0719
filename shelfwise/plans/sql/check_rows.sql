SELECT DISTINCT event_id,
       concat_ws(',',
                 CASE WHEN product_id IS NULL THEN 'product_missing' END,
                 CASE WHEN posted_at IS NULL THEN 'date_missing' END,
                 CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
                 CASE WHEN length(customer_id) > 255 THEN 'customer_too_long' END,
                 CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END) AS violations
FROM review_feed
WHERE violations <> ''
