-- uses: dump_records, dump_review_lines
SELECT record.product_id, record.asin, declared_total,
       count(*) FILTER (is_valid) AS loaded_count,
       declared_total - loaded_count AS missing_count,
       count(*) FILTER (NOT is_valid) AS dropped_count
FROM dump_records record
LEFT JOIN dump_review_lines USING (file_no, record_no)
WHERE record.kept
GROUP BY record.product_id, record.asin, declared_total
HAVING loaded_count < declared_total
