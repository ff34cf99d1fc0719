-- Every review line of every record, and whether it is valid.
-- uses: record_lines, dump_records
WITH tokenized AS (
    SELECT file_no, record_no, line_no, product_id, asin, well_formed, kept,
           regexp_extract_all(text, '[^\s\x0b\x85\pZ]+') AS tokens
    FROM record_lines
    JOIN dump_records USING (file_no, record_no, end_line)
    WHERE line_no - end_line BETWEEN 1 AND downloaded AND bare <> ''
), typed AS (
    SELECT *,
           try_cast(regexp_extract(tokens[1], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) AS review_date,
           tokens[3] AS customer_id,
           try_cast(regexp_extract(tokens[5], '^[+-]?[0-9]+$') AS INTEGER) AS rating,
           try_cast(regexp_extract(tokens[7], '^[+-]?[0-9]+$') AS INTEGER) AS votes,
           try_cast(regexp_extract(tokens[9], '^[+-]?[0-9]+$') AS INTEGER) AS helpful
    FROM tokenized
)
SELECT *,
       len(tokens) < 9 AS is_short,
       coalesce(review_date >= DATE '0001-01-01' AND length(customer_id) <= 255 AND rating BETWEEN 1 AND 5
                AND votes IS NOT NULL AND helpful IS NOT NULL, false) AS is_valid
FROM typed
