SELECT entity_code, period, payroll_type, count(*) AS n_rows,
       count(*) - count(earning_id) AS null_ids, count(*) - count(amount) AS null_amounts,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, max(earning_id) AS max_id
FROM payroll_feed
GROUP BY ALL
