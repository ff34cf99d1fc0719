-- uses: dump_segments
SELECT category_id, first(category_name ORDER BY file_no, line_no, path_depth) AS category_name
FROM dump_segments
WHERE kept
GROUP BY category_id
