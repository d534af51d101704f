WITH entries AS (
    SELECT extract_id, generate_subscripts(layout, 1)::INT AS place, unnest(layout, recursive := true)
    FROM extract_layouts
),
actual AS (
    SELECT *,
           if(place = min(place) OVER (PARTITION BY extract_id, lower(column_name)), lower(column_name), NULL) AS name
    FROM entries
),
expected AS (
    SELECT extract_id, unnest((SELECT list(s) FROM staging_columns s), recursive := true) FROM extract_layouts
),
verdicts AS (
    SELECT coalesce(e.extract_id, a.extract_id) AS extract_id,
           coalesce(e.position, 0) AS expected_position,
           coalesce(a.place, 0) AS actual_position,
           coalesce(e.column_name, a.column_name) AS column_name,
           CASE WHEN a.place IS NULL THEN 'missing'
                WHEN e.position IS NULL THEN 'unexpected'
                WHEN a.data_type IS DISTINCT FROM e.data_type THEN 'type_mismatch'
                WHEN a.place <> e.position THEN 'position_mismatch'
                ELSE 'ok' END AS status
    FROM expected e FULL JOIN actual a ON a.extract_id = e.extract_id AND a.name = lower(e.column_name)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY extract_id) AS import_allowed FROM verdicts
