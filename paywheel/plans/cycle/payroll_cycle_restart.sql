WITH final_rows AS (
    SELECT 'earnings_backup' AS table_name, * FROM earnings_backup
    UNION ALL
    SELECT 'earnings_backup', * FROM earnings WHERE earning_id NOT IN (SELECT earning_id FROM earnings_backup)
    UNION ALL
    SELECT 'earnings', * FROM earnings
    UNION ALL
    SELECT 'earnings', * FROM payroll_feed ANTI JOIN earnings USING (earning_id)
    WHERE earning_id IS NOT NULL AND payroll_type IN (0, 2)
    QUALIFY payroll_type = min(payroll_type) OVER (PARTITION BY earning_id)
)
SELECT table_name, period, payroll_type, count(*) AS n_rows, count(DISTINCT earning_id) AS n_ids,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM final_rows
GROUP BY ALL
