WITH previews AS (
    SELECT entity_code, payroll_type, layout FROM extract_layouts WHERE environment = 'production'
    QUALIFY row_number() OVER (PARTITION BY entity_code, payroll_type ORDER BY extracted_at DESC, extract_id DESC) = 1
),
bodies AS (
    SELECT entity_code, list(payroll_type) AS passed
    FROM previews
    WHERE len(layout) = (SELECT count(*) FROM staging_columns) AND len(layout) = (
        SELECT count(*) FROM staging_columns s
        WHERE lower(s.column_name) = lower(layout[s.position].column_name)
          AND s.data_type = layout[s.position].data_type
    )
    GROUP BY ALL
),
judged AS (
    SELECT f.*, coalesce(list_has_all(passed, if(payroll_type = 1, [1], [0, 2])), false) AS cleared,
           list_position([0, 2, 1], payroll_type) AS turn
    FROM payroll_feed f LEFT JOIN bodies USING (entity_code)
    WHERE payroll_type IN (0, 1, 2)
),
outcomes AS (
    SELECT *, CASE WHEN NOT cleared THEN 'held'
                   WHEN earning_id IS NULL THEN 'rejected'
                   WHEN earning_id IN (SELECT earning_id FROM earnings) THEN 'skipped'
                   WHEN turn > min(turn) FILTER (cleared) OVER (PARTITION BY earning_id) THEN 'skipped'
                   ELSE 'loaded' END AS outcome
    FROM judged
),
stored AS (SELECT entity_code, payroll_type, count(*) AS n_rows FROM earnings GROUP BY ALL)
SELECT entity_code, payroll_type, cleared, count(*) FILTER (outcome = 'held') AS held,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'loaded') AS loaded, loaded + coalesce(any_value(n_rows), 0) AS rows_after
FROM outcomes LEFT JOIN stored USING (entity_code, payroll_type)
GROUP BY entity_code, payroll_type, cleared
