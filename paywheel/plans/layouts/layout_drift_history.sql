WITH pairs AS (
    SELECT extract_id,
           lag(extract_id) OVER (PARTITION BY entity_code, environment, payroll_type
                                 ORDER BY extracted_at, extract_id) AS previous_extract_id
    FROM extract_layouts
    QUALIFY previous_extract_id IS NOT NULL
),
entries AS (
    SELECT extract_id AS id, lower(column_name) AS name, data_type, place
    FROM (
        SELECT extract_id, generate_subscripts(layout, 1)::INT AS place, unnest(layout, recursive := true)
        FROM extract_layouts
    )
    WHERE column_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY id, name)
)
SELECT extract_id, name AS column_name, previous_extract_id,
       CASE WHEN o.place IS NULL THEN 'added'
            WHEN n.place IS NULL THEN 'removed'
            WHEN o.data_type IS DISTINCT FROM n.data_type THEN 'retyped'
            WHEN o.place <> n.place THEN 'moved' END AS change,
       o.data_type AS old_type, n.data_type AS new_type, o.place AS old_position, n.place AS new_position
FROM (FROM pairs JOIN entries ON id = previous_extract_id) o
FULL JOIN (FROM pairs JOIN entries ON id = extract_id) n USING (extract_id, previous_extract_id, name)
WHERE change IS NOT NULL
