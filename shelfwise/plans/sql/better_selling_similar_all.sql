-- uses: better_selling_links
SELECT asin, sales_rank, similar_asin, similar_title, similar_rank,
       (row_number() OVER (PARTITION BY product_id ORDER BY similar_rank, similar_asin))::INTEGER AS place
FROM (SELECT DISTINCT * FROM better_selling_links)
