-- uses: links
WITH RECURSIVE reached (product_id, hops, next_id) USING KEY (product_id) AS (
    SELECT product_id, 0, NULL::BIGINT FROM product WHERE asin = '0000000078'
    UNION ALL
    SELECT src, min(reached.hops) + 1, min(dst)
    FROM reached
    JOIN links ON dst = reached.product_id
    ANTI JOIN recurring.reached known ON known.product_id = src
    GROUP BY src
)
SELECT * FROM reached
