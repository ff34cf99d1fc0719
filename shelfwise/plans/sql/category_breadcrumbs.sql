WITH RECURSIVE parents AS (
    SELECT category_id, min(parent_id) AS parent_id
    FROM category_parent
    WHERE parent_id IN (SELECT category_id FROM category)
    GROUP BY category_id
), rooted AS (
    SELECT category_id, category_id AS root_id, 0 AS path_depth, category_name AS breadcrumb
    FROM category ANTI JOIN parents USING (category_id)
    UNION ALL
    SELECT category.category_id, root_id, path_depth + 1, breadcrumb || ' > ' || category_name
    FROM category JOIN parents USING (category_id) JOIN rooted ON rooted.category_id = parent_id
)
SELECT category_id, root_id, path_depth, breadcrumb FROM category LEFT JOIN rooted USING (category_id)
