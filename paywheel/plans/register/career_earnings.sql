WITH RECURSIVE links AS (
    SELECT e.registration, min(p.registration) AS predecessor
    FROM employees e
    LEFT JOIN (SELECT DISTINCT registration FROM employees) p
        ON p.registration = e.previous_registration AND p.registration <> e.registration
    WHERE e.registration IS NOT NULL
    GROUP BY ALL
),
reached AS (
    SELECT registration, registration AS first_registration FROM links WHERE predecessor IS NULL
    UNION ALL
    SELECT l.registration, r.first_registration FROM reached r JOIN links l ON l.predecessor = r.registration
)
SELECT coalesce(first_registration, registration) AS career, count(DISTINCT registration) AS n_registrations,
       min(period) AS first_period, max(period) AS last_period, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM links LEFT JOIN reached USING (registration) LEFT JOIN earnings USING (registration)
GROUP BY career
