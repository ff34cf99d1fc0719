-- uses: extract_similar_candidates, extract_products
SELECT * FROM extract_similar_candidates WHERE similar_asin IN (SELECT asin FROM extract_products)
