-- uses: links
WITH RECURSIVE degrees AS (
    SELECT product_id, count(dst) AS degree FROM product LEFT JOIN links ON src = product_id GROUP BY ALL
), ranks (iteration, product_id, degree, score) AS (
    SELECT 0, product_id, degree, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT iteration + 1, product_id, degree,
           0.15 + 0.85 * (coalesce(inflow, 0) + avg(if(degree = 0, score, 0)) OVER ())
    FROM ranks
    LEFT JOIN (
        SELECT dst AS product_id, sum(score / degree) AS inflow FROM ranks JOIN links ON src = product_id GROUP BY dst
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, score FROM ranks WHERE iteration = 20
