WITH RECURSIVE links AS (
    SELECT e.registration, min(p.registration) AS predecessor
    FROM employees e
    LEFT JOIN (SELECT DISTINCT registration FROM employees) p
        ON p.registration = e.previous_registration AND p.registration <> e.registration
    WHERE e.registration IS NOT NULL
    GROUP BY ALL
),
reached AS (
    SELECT registration, registration AS first_registration, 0 AS depth FROM links WHERE predecessor IS NULL
    UNION ALL
    SELECT l.registration, r.first_registration, r.depth + 1
    FROM reached r JOIN links l ON l.predecessor = r.registration
)
SELECT registration, first_registration, depth, depth IS NULL AS looped
FROM links LEFT JOIN reached USING (registration)
