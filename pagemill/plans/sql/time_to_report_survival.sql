WITH waits AS (
    SELECT tipo, stored_at::DATE - filed_on AS seen_for, (
        SELECT min(step_date) FROM dated_steps s
        WHERE s.expediente = b.expediente AND movimiento = 'Dictamen' AND step_date >= filed_on
    ) - filed_on AS days
    FROM bill_facts b
    WHERE tipo IS NOT NULL AND filed_on <= stored_at::DATE
), reports AS (
    SELECT tipo, days, count(*) AS n_reported FROM waits WHERE days IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT r.tipo, r.days, count(*) AS n_at_risk, n_reported
    FROM reports r JOIN waits w ON w.tipo = r.tipo AND coalesce(w.days, w.seen_for) >= r.days
    GROUP BY ALL
)
SELECT tipo, days::INTEGER AS days, n_at_risk, n_reported,
    product(1 - n_reported / n_at_risk) OVER (PARTITION BY tipo ORDER BY days) AS survival
FROM risks
