WITH signed AS (
    SELECT *, count(*) OVER (PARTITION BY firmante) AS n_signed,
        TRY_CAST(regexp_extract(expediente, '^\d+(?:-[\pL\pN_]+-|/)(\d+)$', 1) AS INTEGER) AS anio
    FROM (SELECT DISTINCT expediente, firmante FROM bill_signers WHERE firmante IS NOT NULL)
)
SELECT a.firmante AS signer_a, b.firmante AS signer_b, count(*) AS n_bills,
    count(*) / (max(a.n_signed + b.n_signed) - count(*)) AS jaccard,
    min(a.anio) AS first_year, max(a.anio) AS last_year
FROM signed a JOIN signed b ON a.expediente = b.expediente AND a.firmante < b.firmante
GROUP BY ALL HAVING count(*) >= 2
