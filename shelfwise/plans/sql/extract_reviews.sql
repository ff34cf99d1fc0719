-- uses: dump_review_lines
SELECT row_number() OVER (ORDER BY file_no, line_no) AS review_id,
       product_id, review_date, customer_id, rating, votes, helpful
FROM dump_review_lines
WHERE kept AND is_valid
