WITH RECURSIVE reached (category_id, ancestor_id, distance) USING KEY (category_id, ancestor_id) AS (
    SELECT category_id, parent_id, 1 FROM category_parent
    UNION ALL
    SELECT DISTINCT reached.category_id, step.parent_id, reached.distance + 1
    FROM reached
    JOIN category_parent step ON step.category_id = reached.ancestor_id
    ANTI JOIN recurring.reached known ON known.category_id = reached.category_id AND known.ancestor_id = step.parent_id
)
SELECT * FROM reached WHERE category_id <> ancestor_id
