SELECT * FROM (
    SELECT *, concat_ws(',',
        if(earning_id IS NULL, 'null_id', NULL),
        if(count(earning_id) OVER (PARTITION BY earning_id) > 1, 'repeated_id', NULL),
        if(payroll_type NOT IN (0, 1, 2), 'unknown_type', NULL),
        if(amount IS NULL, 'no_amount', NULL),
        if(registration IN (SELECT registration FROM employees), NULL, 'unknown_registration')) AS reasons
    FROM payroll_feed
)
WHERE reasons <> ''
