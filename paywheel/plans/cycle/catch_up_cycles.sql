-- A new id is loaded by the first import that meets it, and backed up by the cycle after that one.
WITH pending AS (FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)),
blocked AS (SELECT count(*) > count(earning_id) FROM (FROM earnings_backup UNION ALL FROM pending)),
loaded AS (
    FROM payroll_feed ANTI JOIN earnings USING (earning_id)
    WHERE earning_id IS NOT NULL AND payroll_type IN (0, 1, 2)
    QUALIFY rank() OVER (PARTITION BY earning_id ORDER BY period, list_position([0, 2, 1], payroll_type)) = 1
),
months AS (
    SELECT period, count(earning_id) AS n,
           count(earning_id) FILTER (earning_id NOT IN (SELECT earning_id FROM earnings_backup)) AS unsaved,
           count(*) FILTER (payroll_type = 0) AS monthly_rows,
           count(*) FILTER (payroll_type = 2) AS supplementary_rows,
           count(*) FILTER (payroll_type = 1) AS thirteenth_rows
    FROM (SELECT DISTINCT period FROM payroll_feed) LEFT JOIN loaded USING (period)
    GROUP BY period
),
cycles AS (
    SELECT *,
           coalesce(lag(if((FROM blocked), 0, unsaved)) OVER (ORDER BY period), (SELECT count(*) FROM pending))
               AS backed_up
    FROM months
)
SELECT period, backed_up, monthly_rows, supplementary_rows, thirteenth_rows,
       ((SELECT count(*) FROM earnings) + sum(n) OVER (ORDER BY period))::BIGINT AS earnings_rows,
       ((SELECT count(*) FROM earnings_backup) + sum(backed_up) OVER (ORDER BY period))::BIGINT AS backup_rows
FROM cycles
