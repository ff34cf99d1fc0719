-- Every word of ten characters in a similar value.
-- uses: head_lines, dump_records
WITH words AS (
    SELECT file_no, record_no, unnest(regexp_extract_all(value, '[\pL\pN_]+')) AS similar_asin
    FROM head_lines
    WHERE key = 'similar'
)
SELECT file_no, record_no, product_id, well_formed, kept, similar_asin
FROM words
JOIN dump_records USING (file_no, record_no)
WHERE length(similar_asin) = 10
