WITH facets AS (
    SELECT expediente, 'tipo' AS facet, tipo AS facet_value FROM bill_facts
    UNION SELECT expediente, 'year', anio::VARCHAR FROM bill_facts
    UNION SELECT expediente, 'comision', comision FROM bill_referrals
    UNION SELECT expediente, 'bloque', bloque FROM bill_signers
), hits AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS n_hits FROM search_hits
)
SELECT sheet_id, facet, facet_value, count(*) AS n_bills, n_hits
FROM hits JOIN facets USING (expediente)
WHERE facet_value IS NOT NULL
GROUP BY ALL
