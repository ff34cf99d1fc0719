-- Each product's last valid upload row.
-- uses: upload_data_lines
SELECT product_id, asin, title, product_group, sales_rank, active
FROM upload_data_lines
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_no DESC, line_no DESC) = 1
