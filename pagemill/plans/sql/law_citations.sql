WITH citations AS (
    SELECT DISTINCT expediente, anio, unnest(
        regexp_extract_all(titulo, '(?i)\pL*ley \d+(?:\.\d{3})*')) AS citation
    FROM bill_facts
), cited AS (
    SELECT replace(citation[5:], '.', '') AS ley, count(DISTINCT expediente) AS n_citing,
        min(anio) AS first_year, max(anio) AS last_year
    FROM citations WHERE citation ILIKE 'ley %' GROUP BY ALL
)
SELECT *, (SELECT min(expediente) FROM bill_facts b WHERE b.ley = cited.ley) AS enacted_by
FROM cited
