WITH matched AS (
    SELECT roster_id, line_no, trim(split_part(value, chr(9), 1), ' ') AS entity_code,
           substr(value, strpos(value, chr(9)) + 1) AS contacts,
           '(?:\s+e\s+|\s*\|\s*|^)(?:\(([^)]*)\))?\s*([^()|@]+?)\s+-\s+\(?([^\s()|]+@[^\s()|]+)\)?' AS pattern,
           regexp_extract_all(contacts, pattern, 1) AS notes,
           regexp_extract_all(contacts, pattern, 2) AS names,
           regexp_extract_all(contacts, pattern, 3) AS emails
    FROM roster_lines WHERE contains(value, chr(9))
)
SELECT roster_id, line_no, generate_subscripts(emails, 1)::INT AS position, entity_code,
       unnest(names) AS contact_name, unnest(emails) AS email, nullif(unnest(notes), '') AS note
FROM matched
