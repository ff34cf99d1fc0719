-- The events of the review feed that break no rule, each once.
SELECT DISTINCT *
FROM review_feed
WHERE posted_at IS NOT NULL AND product_id IS NOT NULL AND length(customer_id) <= 255
  AND (rating IS NULL OR rating BETWEEN 1 AND 5)
