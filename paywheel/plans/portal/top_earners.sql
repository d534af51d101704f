SELECT entity_code, period, registration, sum(amount)::DECIMAL(28, 2) AS total_amount,
       (rank() OVER (PARTITION BY entity_code, period ORDER BY sum(amount) DESC))::INT AS pay_rank
FROM earnings SEMI JOIN employees USING (registration)
WHERE amount IS NOT NULL
GROUP BY entity_code, period, registration
QUALIFY pay_rank <= 10
