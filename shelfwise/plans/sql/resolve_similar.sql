-- uses: extract_similar_candidates, extract_products
SELECT link.product_id, similar_asin, coalesce(crawled.product_id, product.product_id) AS similar_id,
       if(crawled.asin IS NULL, 'catalog', 'dump') AS found_in
FROM extract_similar_candidates link
LEFT JOIN extract_products crawled ON crawled.asin = similar_asin
LEFT JOIN product ON product.asin = similar_asin
WHERE similar_id IS NOT NULL
