SELECT product_group, asin, title, sales_rank
FROM product
WHERE sales_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_group ORDER BY sales_rank, asin) <= 10
ORDER BY product_group NULLS LAST, sales_rank, asin
