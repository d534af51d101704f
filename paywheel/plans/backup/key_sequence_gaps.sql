WITH neighbours AS (
    SELECT earning_id AS low, lead(earning_id) OVER (ORDER BY earning_id) AS high
    FROM (SELECT DISTINCT earning_id FROM earnings WHERE earning_id IS NOT NULL)
)
SELECT low + 1 AS gap_start, high - 1 AS gap_end, high - low - 1 AS gap_size,
       count(DISTINCT b.earning_id) AS ids_in_backup
FROM neighbours
LEFT JOIN earnings_backup b ON b.earning_id > low AND b.earning_id < high
WHERE high - low > 1
GROUP BY low, high
