-- Every line that belongs to a record, with its key and value and the number of its record's end line.
WITH numbered AS (
    SELECT file_no, line_no, regexp_replace(line_text, '\r$', '') AS text,
           count(*) FILTER (starts_with(line_text, 'Id:')) OVER (PARTITION BY file_no ORDER BY line_no) AS record_no
    FROM dump_line
), split AS (
    SELECT *,
           regexp_replace(text, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS bare,
           regexp_extract(text, '^[\s\x0b\x85\pZ]*([^:]*):', 1) AS key,
           regexp_extract(text, ':[\s\x0b\x85\pZ]*(.*)', 1) AS value
    FROM numbered
    WHERE record_no > 0
)
SELECT *,
       regexp_extract(value, '^([+-]?[0-9]+)[\s\x0b\x85\pZ]*$', 1) AS digits,
       min(line_no) OVER record AS first_line,
       min(line_no) FILTER (key = 'reviews' OR bare = 'discontinued product') OVER record AS end_line
FROM split
WINDOW record AS (PARTITION BY file_no, record_no)
