SELECT * FROM product WHERE product_id IN (SELECT product_id FROM lookup_request)
