-- Every data line of the uploads, typed, and whether it is valid.
WITH lines AS (
    SELECT file_no, line_no, regexp_replace(line_text, '\r$', '') AS text,
           ends_with(first_value(text) OVER (PARTITION BY file_no ORDER BY line_no), ',active') AS has_active
    FROM upload_line
), split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM lines
    WHERE line_no > 1 AND text <> ''
), typed AS (
    SELECT *,
           try_cast(regexp_extract(fields[1], '^[\s\x0b\x85\pZ]*([+-]?[0-9]+)[\s\x0b\x85\pZ]*$', 1) AS BIGINT)
               AS product_id,
           fields[2] AS asin, fields[3] AS title, fields[4] AS product_group,
           try_cast(regexp_extract(fields[5], '^[\s\x0b\x85\pZ]*([+-]?[0-9]+)[\s\x0b\x85\pZ]*$', 1) AS INTEGER)
               AS sales_rank,
           CASE WHEN NOT has_active OR lower(fields[6]) = 'true' THEN true
                WHEN lower(fields[6]) = 'false' THEN false END AS active
    FROM split
)
SELECT *,
       coalesce(regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)*') AND len(fields) = if(has_active, 6, 5)
                AND product_id IS NOT NULL AND length(asin) <= 20
                AND (fields[5] IS NULL OR sales_rank IS NOT NULL)
                AND (fields[6] IS NULL OR active IS NOT NULL), false) AS is_valid
FROM typed
