WITH used AS (
    SELECT 'earnings' AS source_table, registration FROM earnings
    UNION ALL SELECT 'payroll_feed', registration FROM payroll_feed
    UNION ALL SELECT 'employment_status', registration FROM employment_status
),
unmatched AS (
    SELECT source_table, registration, count(*) AS n_rows
    FROM used ANTI JOIN employees USING (registration) WHERE registration IS NOT NULL GROUP BY ALL
),
cores AS (
    SELECT ltrim(trim(registration, ' '), '0') AS core, any_value(registration) AS suggested_registration
    FROM employees GROUP BY core HAVING core <> '' AND count(DISTINCT registration) = 1
)
SELECT unmatched.*, suggested_registration
FROM unmatched LEFT JOIN cores ON core = ltrim(trim(registration, ' '), '0')
