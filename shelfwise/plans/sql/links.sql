-- The similar links between two different stored products.
SELECT source.product_id AS src, target.product_id AS dst
FROM product_similar
JOIN product source USING (product_id)
JOIN product target ON target.asin = similar_asin
WHERE src <> dst
