WITH signers AS (
    SELECT expediente, list(struct_pack(ord, firmante, distrito, bloque) ORDER BY ord) AS items
    FROM (SELECT DISTINCT * FROM bill_signers) GROUP BY expediente
), referrals AS (
    SELECT expediente, list(struct_pack(ord, comision) ORDER BY ord) AS items
    FROM (SELECT DISTINCT * FROM bill_referrals) GROUP BY expediente
), steps AS (
    SELECT expediente,
        list(struct_pack(ord, camara, movimiento, fecha, resultado) ORDER BY ord) AS items
    FROM (SELECT DISTINCT * FROM bill_steps) GROUP BY expediente
)
SELECT expediente, anio, tipo, titulo, link_url, sumario, meta, keywords,
    coalesce(signers.items, []) AS firmantes,
    coalesce(referrals.items, []) AS giros,
    coalesce(steps.items, []) AS tramites
FROM bill_facts LEFT JOIN signers USING (expediente) LEFT JOIN referrals USING (expediente)
    LEFT JOIN steps USING (expediente)
