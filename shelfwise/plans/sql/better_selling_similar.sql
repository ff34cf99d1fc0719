-- uses: better_selling_links
SELECT similar_asin, similar_title AS title, similar_rank AS sales_rank
FROM better_selling_links
WHERE asin = '0000000078'
ORDER BY similar_rank, similar_asin
