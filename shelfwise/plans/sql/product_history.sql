-- uses: upload_data_lines
WITH states AS (
    SELECT product_id, asin, title, product_group, sales_rank, active, file_no
    FROM upload_data_lines
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY product_id, file_no ORDER BY line_no DESC) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY (asin, title, product_group, sales_rank, active) IS DISTINCT FROM
            lag((asin, title, product_group, sales_rank, active)) OVER (PARTITION BY product_id ORDER BY file_no)
)
SELECT * EXCLUDE (file_no), (row_number() OVER history)::INTEGER AS version_no,
       file_no AS from_file, lead(file_no) OVER history AS to_file
FROM versions
WINDOW history AS (PARTITION BY product_id ORDER BY file_no)
