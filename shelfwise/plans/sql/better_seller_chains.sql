-- uses: links
WITH RECURSIVE steps AS (
    SELECT src, first(dst ORDER BY target.sales_rank, target.asin) AS dst
    FROM links
    JOIN product source ON source.product_id = src
    JOIN product target ON target.product_id = dst AND target.sales_rank < source.sales_rank
    GROUP BY src
), trails (product_id, final_id, final_rank, step_count) AS (
    SELECT product_id, product_id, sales_rank, 0 FROM product ANTI JOIN steps ON src = product_id
    UNION ALL
    SELECT src, final_id, final_rank, step_count + 1 FROM trails JOIN steps ON dst = product_id
)
SELECT * FROM trails
