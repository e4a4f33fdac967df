-- The stored steps, copies once, with the day that their date text spells.
SELECT * EXCLUDE (stripped),
    CASE
        WHEN regexp_full_match(stripped, '\d\d/\d\d/(19|20)\d\d|(19|20)\d\d-\d\d-\d\d')
        THEN try_strptime(stripped, ['%d/%m/%Y', '%Y-%m-%d'])::DATE
    END AS step_date
FROM (
    SELECT DISTINCT *, regexp_replace(fecha, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped
    FROM bill_steps
)
