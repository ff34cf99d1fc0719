WITH points AS (
    SELECT product_group, ln(1 + count(review_id)) AS x, ln(sales_rank) AS y
    FROM product LEFT JOIN review USING (product_id)
    WHERE sales_rank > 0
    GROUP BY product_id, product_group, sales_rank
)
SELECT product_group, count(*) AS product_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY product_group
