WITH entries AS (
    SELECT trim(split_part(value, chr(9), 1), ' ') AS entity_code, issued_on,
           regexp_extract_all(lower(substr(value, strpos(value, chr(9)) + 1)), '[^\s()|]+@[^\s()|]+') AS emails
    FROM roster_lines WHERE contains(value, chr(9))
),
editions AS (
    SELECT entity_code, issued_on, list_distinct(flatten(list(emails))) AS listed
    FROM entries WHERE entity_code <> '' GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(listed) OVER (PARTITION BY entity_code ORDER BY issued_on), []) AS earlier FROM editions
)
SELECT entity_code, issued_on, unnest([e FOR e IN listed IF NOT list_contains(earlier, e)]) AS email, 'added' AS change
FROM compared
UNION ALL
SELECT entity_code, issued_on, unnest([e FOR e IN earlier IF NOT list_contains(listed, e)]), 'removed' FROM compared
