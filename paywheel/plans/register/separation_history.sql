WITH moments AS (
    SELECT registration, recorded_at, max(separation_date) AS separation_date
    FROM employment_status WHERE registration IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY registration ORDER BY recorded_at)
    QUALIFY row_number() OVER w = 1 OR separation_date IS DISTINCT FROM lag(separation_date) OVER w
)
SELECT registration, (row_number() OVER v)::INT AS version, separation_date,
       recorded_at AS valid_from, lead(recorded_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY registration ORDER BY recorded_at)
