-- The lines of each record before its end line.
-- uses: record_lines
SELECT * FROM record_lines WHERE end_line IS NULL OR line_no < end_line
