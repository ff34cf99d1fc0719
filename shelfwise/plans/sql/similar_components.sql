-- uses: neighbours
WITH RECURSIVE smallest (product_id, component_id) USING KEY (product_id) AS (
    SELECT product_id, product_id FROM product
    UNION ALL
    SELECT dst, min(smallest.component_id)
    FROM smallest
    JOIN neighbours ON src = smallest.product_id
    JOIN recurring.smallest known ON known.product_id = dst AND smallest.component_id < known.component_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest
