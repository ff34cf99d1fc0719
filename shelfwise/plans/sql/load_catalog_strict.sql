-- uses: dump_records, dump_review_lines, dump_segments
WITH repeats AS (
    SELECT file_no FROM dump_records WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY file_no, product_id ORDER BY record_no) > 1
         OR row_number() OVER (PARTITION BY file_no, asin ORDER BY record_no) > 1
), loops AS (
    SELECT file_no FROM dump_segments WHERE well_formed AND parent_id IS NOT NULL
    GROUP BY file_no, category_id
    HAVING last(parent_id ORDER BY line_no, path_depth) = category_id
), counted AS (
    SELECT file_no,
           (SELECT count(*) FROM dump_records WHERE file_no = f.file_no AND NOT well_formed) AS bad_records,
           (SELECT count(*) FROM repeats WHERE file_no = f.file_no) AS repeated_keys,
           (SELECT count(*) FROM dump_review_lines
            WHERE file_no = f.file_no AND well_formed AND NOT is_valid AND NOT is_short) AS bad_reviews,
           (SELECT count(*) FROM loops WHERE file_no = f.file_no) AS own_parents,
           (SELECT count(*) FROM dump_records WHERE file_no = f.file_no) AS records,
           (SELECT count(*) FROM dump_review_lines WHERE file_no = f.file_no AND is_valid) AS reviews
    FROM (SELECT DISTINCT file_no FROM dump_line) f
)
SELECT file_no, bad_records, repeated_keys, bad_reviews, own_parents,
       bad_records + repeated_keys + bad_reviews + own_parents = 0 AS accepted,
       if(accepted, records, 0) AS product_count,
       if(accepted, reviews, 0) AS review_count
FROM counted
