WITH lines AS (
    SELECT *, contains(value, chr(9)) AS has_tab,
           CASE WHEN has_tab THEN trim(split_part(value, chr(9), 1), ' ') END AS entity_code,
           substr(value, strpos(value, chr(9)) + 1) AS rest,
           len(regexp_extract_all(rest, '[^\s()|]+@[^\s()|]+')) AS addresses,
           '(?:\s+e\s+|\s*\|\s*|^)(?:\(([^)]*)\))?\s*([^()|@]+?)\s+-\s+\(?([^\s()|]+@[^\s()|]+)\)?' AS contact,
           len(regexp_extract_all(rest, contact)) AS contacts,
           regexp_replace(rest, contact, '', 'g') AS left_over
    FROM roster_lines
)
SELECT roster_id, line_no, issued_on, entity_code,
       concat_ws(',',
           if(NOT has_tab AND addresses > 0, 'no_tab', NULL),
           if(entity_code = '', 'no_code', NULL),
           if(entity_code <> '' AND entity_code NOT IN (SELECT entity_code FROM employees), 'unknown_body', NULL),
           if(entity_code <> '' AND count(*) OVER (PARTITION BY roster_id, entity_code) > 1, 'listed_twice', NULL),
           if(has_tab AND addresses = 0, 'no_address', NULL),
           if(has_tab AND contacts < addresses, 'unread_address', NULL),
           if(has_tab AND regexp_matches(left_over, '[^\s|]'), 'unread_text', NULL)) AS problems,
       value
FROM lines
QUALIFY problems <> ''
