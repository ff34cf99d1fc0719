-- Each product's distinct reviewing people.
SELECT DISTINCT product_id, customer_id FROM review WHERE customer_id <> 'GUEST'
