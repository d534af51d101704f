WITH headers AS (
    SELECT file_id, [lower(trim(name, ' ')) FOR name IN string_split(value, ';')] AS names,
           ['earning_id', 'registration', 'period', 'payroll_type', 'amount', 'entity_code'] AS wanted
    FROM extract_lines WHERE line_no = 1
)
SELECT file_id, line_no,
       nullif(f[list_position(names, 'earning_id')], '') AS earning_id,
       nullif(f[list_position(names, 'registration')], '') AS registration,
       nullif(f[list_position(names, 'period')], '') AS period,
       nullif(f[list_position(names, 'payroll_type')], '') AS payroll_type,
       nullif(f[list_position(names, 'amount')], '') AS amount,
       nullif(f[list_position(names, 'entity_code')], '') AS entity_code,
       names <> wanted AS realigned
FROM (SELECT *, string_split(value, ';') AS f FROM extract_lines WHERE line_no > 1)
JOIN headers USING (file_id)
WHERE list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted) AND len(f) = len(names)
