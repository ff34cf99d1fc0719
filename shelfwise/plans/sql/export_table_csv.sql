SELECT product_id, nullif(asin, '') AS asin, nullif(title, '') AS title, nullif(product_group, '') AS product_group,
       sales_rank, active
FROM product
