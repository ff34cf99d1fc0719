-- uses: dump_records
SELECT product_id, asin, title, product_group, sales_rank, active FROM dump_records WHERE kept
