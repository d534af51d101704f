WITH due AS (SELECT max(period) AS p FROM payroll_feed),
bodies AS (SELECT entity_code, max(period) FILTER (payroll_type = 0) AS last_loaded FROM earnings GROUP BY ALL),
latest_lines AS (
    SELECT trim(split_part(value, chr(9), 1), ' ') AS entity_code,
           regexp_extract_all(lower(substr(value, strpos(value, chr(9)) + 1)), '[^\s()|]+@[^\s()|]+') AS found
    FROM roster_lines WHERE contains(value, chr(9))
    QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY issued_on DESC, roster_id DESC, line_no DESC) = 1
)
SELECT entity_code, (FROM due) AS period, last_loaded,
       nullif(array_to_string(list_sort(list_distinct(found)), ','), '') AS emails
FROM bodies LEFT JOIN latest_lines USING (entity_code)
WHERE (FROM due) IS NOT NULL
  AND entity_code NOT IN (SELECT entity_code FROM payroll_feed f WHERE payroll_type = 0 AND f.period = (FROM due))
