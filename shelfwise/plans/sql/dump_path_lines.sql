-- The head lines that a categories line announces, numbered within their record.
-- uses: head_lines
SELECT file_no, record_no, line_no, text,
       (row_number() OVER (PARTITION BY file_no, record_no ORDER BY line_no) - 1)::INTEGER AS path_no
FROM head_lines path
WHERE EXISTS (
    SELECT 1 FROM head_lines header
    WHERE header.file_no = path.file_no AND header.record_no = path.record_no AND header.key = 'categories'
      AND path.line_no - header.line_no BETWEEN 1 AND try_cast(header.digits AS INTEGER)
)
