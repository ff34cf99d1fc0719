-- The reviews of stored products, with the product's columns and the helpful ratio.
SELECT *, helpful / nullif(votes, 0) AS ratio FROM review JOIN product USING (product_id)
