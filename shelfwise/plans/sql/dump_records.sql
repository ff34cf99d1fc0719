-- Every record's fields, and whether it is well-formed and kept.
-- uses: record_lines, head_lines
WITH heads AS (
    SELECT file_no, record_no, end_line,
           try_cast(arg_min(digits, line_no) AS BIGINT) AS product_id,
           arg_max(value, line_no) FILTER (key = 'ASIN') AS asin,
           arg_max(value, line_no) FILTER (key = 'title') AS title,
           arg_max(value, line_no) FILTER (key = 'group') AS product_group,
           try_cast(arg_max(digits, line_no) FILTER (key = 'salesrank') AS INTEGER) AS sales_rank,
           bool_or(key = 'salesrank') AS has_rank,
           bool_or(key = 'categories' AND try_cast(digits AS INTEGER) IS NULL) AS bad_categories,
           coalesce(sum(try_cast(digits AS INTEGER)) FILTER (key = 'categories'), 0) AS announced_paths,
           count(*) FILTER (starts_with(bare, '|')) AS bar_lines
    FROM head_lines
    GROUP BY file_no, record_no, end_line
), fields AS (
    SELECT heads.*,
           ending.key IS NULL OR ending.key = 'reviews' AS active,
           CASE WHEN ending.key = 'reviews' THEN
               ('0' || regexp_extract(ending.text, 'downloaded:[\s\x0b\x85\pZ]*([0-9]+)', 1))::DOUBLE
           END AS downloaded,
           CASE WHEN ending.key = 'reviews' THEN
               coalesce(try_cast(regexp_extract(ending.text, 'total:[\s\x0b\x85\pZ]*([0-9]+)', 1) AS BIGINT), 0)
           END AS declared_total,
           asin IS NULL OR length(asin) > 20 AS bad_asin,
           bad_categories OR (has_rank AND sales_rank IS NULL) AS bad_number,
           heads.end_line IS NOT NULL AND product_id IS NOT NULL AND NOT bad_asin AND NOT bad_number AS well_formed
    FROM heads
    LEFT JOIN record_lines ending ON ending.file_no = heads.file_no AND ending.line_no = heads.end_line
)
SELECT *,
       well_formed
           AND row_number() OVER (PARTITION BY well_formed, product_id ORDER BY file_no, record_no) = 1
           AND row_number() OVER (PARTITION BY well_formed, asin ORDER BY file_no, record_no) = 1 AS kept
FROM fields
