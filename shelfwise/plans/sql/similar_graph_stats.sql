-- uses: links, neighbours
WITH triangles AS (
    SELECT a.src
    FROM neighbours a
    JOIN neighbours b ON b.src = a.src AND a.dst < b.dst
    JOIN neighbours c ON c.src = a.dst AND c.dst = b.dst
), counted AS (
    SELECT product_id,
           (SELECT count(*) FROM links WHERE src = product_id) AS out_degree,
           (SELECT count(*) FROM links WHERE dst = product_id) AS in_degree,
           (SELECT count(*) FROM neighbours WHERE src = product_id) AS neighbour_count,
           (SELECT count(*) FROM triangles WHERE src = product_id) AS triangle_count
    FROM product
)
SELECT *, 2 * triangle_count / nullif(neighbour_count * (neighbour_count - 1), 0) AS clustering FROM counted
