WITH per_bill AS (
    SELECT expediente, anio, tipo, ley,
        bool_or(movimiento = 'Dictamen') AS reported,
        bool_or(movimiento = 'Aprobado') AS approved,
        count(DISTINCT camara)
            FILTER (movimiento = 'Aprobado' AND camara IN ('Diputados', 'Senado')) AS chambers,
        min(step_date - filed_on) FILTER (movimiento = 'Aprobado' AND step_date >= filed_on) AS days
    FROM bill_facts LEFT JOIN dated_steps USING (expediente) GROUP BY ALL
)
SELECT anio, tipo, count(*) AS n_filed,
    count(*) FILTER (reported) AS n_reported, count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (chambers = 2) AS n_both_chambers, count(ley) AS n_laws,
    median(days)::DOUBLE AS median_days
FROM per_bill GROUP BY ALL
