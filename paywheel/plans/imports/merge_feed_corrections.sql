WITH undisputed AS (
    SELECT * FROM (SELECT DISTINCT * FROM payroll_feed WHERE payroll_type IN (0, 1, 2) AND earning_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY earning_id) = 1
)
SELECT * FROM earnings ANTI JOIN undisputed USING (earning_id)
UNION ALL
SELECT * FROM undisputed
