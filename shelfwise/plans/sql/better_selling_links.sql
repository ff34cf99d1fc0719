-- Each stored link whose target sells better than its source.
SELECT source.product_id, source.asin, source.sales_rank, similar_asin,
       target.product_id AS similar_id, target.title AS similar_title, target.sales_rank AS similar_rank
FROM product source
JOIN product_similar USING (product_id)
JOIN product target ON target.asin = similar_asin AND target.sales_rank < source.sales_rank
