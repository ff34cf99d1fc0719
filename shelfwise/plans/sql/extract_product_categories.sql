-- uses: dump_segments
SELECT DISTINCT product_id, category_id FROM dump_segments WHERE kept
