-- uses: dump_segments
SELECT category_id, parent_id
FROM dump_segments
WHERE kept AND parent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY file_no DESC, line_no DESC, path_depth DESC) = 1
    AND parent_id <> category_id
