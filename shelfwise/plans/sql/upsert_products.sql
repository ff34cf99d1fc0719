-- uses: latest_uploads
WITH accepted AS (
    SELECT * FROM latest_uploads offer
    WHERE NOT EXISTS (SELECT 1 FROM product WHERE asin = offer.asin AND product_id <> offer.product_id)
      AND (asin IN (SELECT asin FROM product)
           OR NOT EXISTS (SELECT 1 FROM latest_uploads WHERE asin = offer.asin AND product_id < offer.product_id))
), changed AS (
    SELECT * FROM accepted EXCEPT SELECT * FROM product
)
SELECT *, if(product_id IN (SELECT product_id FROM product), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM product ANTI JOIN changed USING (product_id)
