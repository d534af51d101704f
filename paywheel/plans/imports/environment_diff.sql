WITH sets AS (
    SELECT side, earning_id,
           list_sort(list(DISTINCT (registration, period, payroll_type, amount, entity_code))) AS whole,
           list_sort(list(DISTINCT registration)) AS registration,
           list_sort(list(DISTINCT period)) AS period,
           list_sort(list(DISTINCT payroll_type)) AS payroll_type,
           list_sort(list(DISTINCT amount)) AS amount,
           list_sort(list(DISTINCT entity_code)) AS entity_code
    FROM (SELECT 'p' AS side, * FROM payroll_feed UNION ALL SELECT 'a', * FROM payroll_feed_acceptance)
    WHERE earning_id IS NOT NULL
    GROUP BY side, earning_id
)
SELECT earning_id,
       CASE WHEN a.side IS NULL THEN 'production_only' WHEN p.side IS NULL THEN 'acceptance_only'
            ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',',
           if(p.registration IS DISTINCT FROM a.registration, 'registration', NULL),
           if(p.period IS DISTINCT FROM a.period, 'period', NULL),
           if(p.payroll_type IS DISTINCT FROM a.payroll_type, 'payroll_type', NULL),
           if(p.amount IS DISTINCT FROM a.amount, 'amount', NULL),
           if(p.entity_code IS DISTINCT FROM a.entity_code, 'entity_code', NULL)) END AS differing_columns
FROM (FROM sets WHERE side = 'p') p FULL JOIN (FROM sets WHERE side = 'a') a USING (earning_id)
WHERE p.whole IS DISTINCT FROM a.whole
