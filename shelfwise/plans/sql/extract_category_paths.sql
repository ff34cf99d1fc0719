-- uses: dump_segments
SELECT product_id, path_no, path_depth, category_id, category_name, parent_id FROM dump_segments WHERE kept
