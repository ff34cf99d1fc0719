-- uses: neighbours
WITH RECURSIVE voters AS (
    SELECT src, dst FROM neighbours UNION ALL SELECT product_id, product_id FROM product
), labelled (iteration, product_id, community_id) AS (
    SELECT 0, product_id, product_id FROM product
    UNION ALL
    SELECT iteration + 1, dst, first(community_id ORDER BY votes DESC, community_id)
    FROM (
        SELECT iteration, dst, community_id, count(*) AS votes
        FROM labelled JOIN voters ON src = product_id
        WHERE iteration < 10
        GROUP BY ALL
    )
    GROUP BY iteration, dst
)
SELECT product_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labelled
WHERE iteration = 10
