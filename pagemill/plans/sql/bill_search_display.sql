WITH filled AS (
    SELECT sheet_id, list(param) AS params FROM sheet_values GROUP BY sheet_id
), signers AS (
    SELECT expediente, list(firmante ORDER BY ord) AS names
    FROM (SELECT DISTINCT * FROM bill_signers) GROUP BY expediente
), referrals AS (
    SELECT expediente, list(comision ORDER BY ord) AS desks
    FROM (SELECT DISTINCT * FROM bill_referrals) GROUP BY expediente
), steps AS (
    SELECT expediente, list(movimiento ORDER BY ord) AS moves,
        list(fecha ORDER BY ord) FILTER (movimiento = 'Dictamen') AS reports
    FROM (SELECT DISTINCT * FROM bill_steps) GROUP BY expediente
)
SELECT sheet_id, expediente,
    CASE WHEN 'strMostrarFirmantes' IN params THEN coalesce(names, []) END AS firmantes,
    CASE WHEN 'strMostrarComisiones' IN params THEN coalesce(desks, []) END AS comisiones,
    CASE WHEN 'strMostrarTramites' IN params THEN coalesce(moves, []) END AS tramites,
    CASE WHEN 'strMostrarDictamenes' IN params THEN coalesce(reports, []) END AS dictamenes
FROM search_hits LEFT JOIN filled USING (sheet_id) LEFT JOIN signers USING (expediente)
    LEFT JOIN referrals USING (expediente) LEFT JOIN steps USING (expediente)
