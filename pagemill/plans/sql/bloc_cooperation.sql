WITH signer_rows AS (
    SELECT DISTINCT expediente, ord, bloque,
        TRY_CAST(regexp_extract(expediente, '^\d+(?:-[\pL\pN_]+-|/)(\d+)$', 1) AS INTEGER) AS anio
    FROM bill_signers WHERE bloque IS NOT NULL
), leads AS (
    SELECT *, count(*) OVER (PARTITION BY anio, bloque) AS n_led FROM signer_rows WHERE ord = 0
)
SELECT l.anio, l.bloque AS lead_bloc, s.bloque AS supporting_bloc,
    count(DISTINCT expediente) AS n_bills, count(*) AS n_signatures,
    count(DISTINCT expediente) / max(n_led) AS share
FROM leads l JOIN signer_rows s USING (expediente)
WHERE s.ord > 0 GROUP BY ALL
