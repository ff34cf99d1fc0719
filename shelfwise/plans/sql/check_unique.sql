-- uses: dump_records, dump_segments, dump_similar_asins, upload_data_lines
WITH key_values (rule_name, key_value) AS (
    SELECT 'dump_id', product_id::TEXT FROM dump_records WHERE well_formed
    UNION ALL SELECT 'dump_asin', asin FROM dump_records WHERE well_formed
    UNION ALL SELECT 'dump_category', category_id::TEXT FROM dump_segments WHERE well_formed
              GROUP BY category_id, category_name
    UNION ALL SELECT 'dump_similar', product_id || ':' || similar_asin FROM dump_similar_asins WHERE well_formed
    UNION ALL SELECT 'upload_id', product_id::TEXT FROM upload_data_lines WHERE is_valid
    UNION ALL SELECT 'upload_asin', asin FROM upload_data_lines WHERE is_valid
)
SELECT rule_name, key_value, count(*) AS row_count FROM key_values GROUP BY ALL HAVING row_count > 1
