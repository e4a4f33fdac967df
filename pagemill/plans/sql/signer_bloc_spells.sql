WITH marked AS (
    SELECT firmante, bloque, filed_on, expediente, ord,
        bloque IS DISTINCT FROM lag(bloque) OVER career AS opens
    FROM (SELECT DISTINCT * FROM bill_signers) JOIN bill_facts USING (expediente)
    WHERE firmante IS NOT NULL AND bloque IS NOT NULL AND filed_on IS NOT NULL
    WINDOW career AS (PARTITION BY firmante ORDER BY filed_on, expediente, ord)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER career::INTEGER AS spell_no
    FROM marked
    WINDOW career AS (PARTITION BY firmante ORDER BY filed_on, expediente, ord)
)
SELECT firmante, spell_no, bloque, min(filed_on) AS first_day, max(filed_on) AS last_day,
    count(DISTINCT expediente) AS n_bills
FROM numbered GROUP BY ALL
