-- Every segment on a path line, with its depth and predecessor.
-- uses: dump_path_lines, dump_records
WITH pieces AS (
    SELECT file_no, record_no, line_no, path_no,
           unnest(string_split(text, '|')) AS piece, generate_subscripts(string_split(text, '|'), 1) AS piece_no
    FROM dump_path_lines
), named AS (
    SELECT *,
           try_cast(regexp_extract(piece, '^(.+?)\[([0-9]+)\]', 2) AS BIGINT) AS category_id,
           regexp_replace(regexp_extract(piece, '^(.+?)\[([0-9]+)\]', 1), '[\s\x0b\x85\pZ]+$', '') AS category_name
    FROM pieces
)
SELECT file_no, line_no, product_id, well_formed, kept, path_no, category_id, category_name,
       (row_number() OVER path - 1)::INTEGER AS path_depth,
       lag(category_id) OVER path AS parent_id
FROM named
JOIN dump_records USING (file_no, record_no)
WHERE piece_no > 1 AND category_id IS NOT NULL
WINDOW path AS (PARTITION BY file_no, line_no ORDER BY piece_no)
