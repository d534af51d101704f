WITH judged AS (
    SELECT file_id, line_no, string_split(value, ';') AS f,
           CASE WHEN file_id NOT IN (
                    SELECT file_id FROM extract_lines
                    WHERE line_no = 1
                      AND lower(value) = 'earning_id;registration;period;payroll_type;amount;entity_code'
                ) THEN 'blocked'
                WHEN len(f) <> 6 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '\d{4}-\d{2}-01') OR f[3] < '1900'
                     OR f[3][6:7] NOT BETWEEN '01' AND '12' THEN 'bad_period'
                WHEN f[4] NOT IN ('0', '1', '2') THEN 'bad_type'
                WHEN f[5] <> '' AND NOT regexp_full_match(f[5], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_amount'
                WHEN f[6] = '' THEN 'no_entity'
                WHEN try_cast(f[1] AS BIGINT) IN (SELECT earning_id FROM earnings) THEN 'known'
                ELSE 'loaded' END AS outcome
    FROM extract_lines
    WHERE line_no > 1 AND value <> ''
)
SELECT file_id, line_no, outcome,
       g[1]::BIGINT AS earning_id, nullif(g[2], '') AS registration, g[3]::DATE AS period,
       g[4]::INT AS payroll_type, nullif(g[5], '')::DECIMAL(18, 2) AS amount, g[6] AS entity_code
FROM (SELECT *, CASE WHEN outcome IN ('known', 'loaded') THEN f END AS g FROM judged)
