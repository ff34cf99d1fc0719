-- uses: record_lines, dump_records, dump_review_lines
SELECT file_no, record_no, 'bad_id' AS issue, 'error' AS severity FROM dump_records WHERE product_id IS NULL
UNION SELECT file_no, record_no, 'bad_asin', 'error' FROM dump_records WHERE bad_asin
UNION SELECT file_no, record_no, 'bad_number', 'error' FROM dump_records WHERE bad_number
UNION SELECT file_no, record_no, 'unended', 'error' FROM dump_records WHERE end_line IS NULL
UNION SELECT file_no, record_no, 'bad_review', 'error' FROM dump_review_lines WHERE NOT is_valid AND NOT is_short
UNION SELECT file_no, record_no, 'short_review', 'warning' FROM dump_review_lines WHERE is_short
UNION SELECT file_no, record_no, 'path_count', 'warning' FROM dump_records WHERE bar_lines <> announced_paths
UNION SELECT file_no, record_no, 'review_count', 'warning'
      FROM record_lines JOIN dump_records USING (file_no, record_no, end_line)
      GROUP BY file_no, record_no, downloaded
      HAVING count(*) FILTER (line_no > end_line AND bare <> '') <> downloaded
