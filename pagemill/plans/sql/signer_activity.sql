WITH signed AS (
    SELECT *, count(DISTINCT firmante) OVER (PARTITION BY expediente) AS n_names,
        expediente IN (SELECT expediente FROM bill_steps WHERE movimiento = 'Aprobado') AS approved,
        TRY_CAST(regexp_extract(expediente, '^\d+(?:-[\pL\pN_]+-|/)(\d+)$', 1) AS INTEGER) AS anio
    FROM bill_signers WHERE firmante IS NOT NULL
)
SELECT firmante, anio, count(DISTINCT expediente) AS n_bills,
    count(DISTINCT expediente) FILTER (ord = 0) AS n_led,
    count(DISTINCT expediente) FILTER (n_names = 1) AS n_alone,
    count(DISTINCT expediente) FILTER (approved) AS n_approved
FROM signed GROUP BY ALL
