-- The bills that fail none of a sheet's predicates and have one of its keywords, if it has any.
WITH conditions AS (
    SELECT sheet_id, param, stripped AS wanted,
        TRY_CAST(regexp_extract(stripped, '^\d{1,9}$') AS BIGINT) AS wanted_number,
        coalesce(date_value, CASE
            WHEN regexp_full_match(stripped, '\d\d/\d\d/(19|20)\d\d|(19|20)\d\d-\d\d-\d\d')
            THEN try_strptime(stripped, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END) AS wanted_day
    FROM sheet_values
), described AS (
    SELECT b.*,
        [TRY_CAST(regexp_extract(piece, '^[\s\pZ]*(\d{1,9})[\s\pZ]*$', 1) AS BIGINT)
            FOR piece IN string_split(agenda, '/')] AS agenda_parts,
        (SELECT list(firmante) FROM bill_signers c WHERE c.expediente = b.expediente) AS names,
        (SELECT list(comision) FROM bill_referrals c WHERE c.expediente = b.expediente) AS desks,
        (SELECT list('str' || movimiento || camara) FROM bill_steps c
            WHERE c.expediente = b.expediente) AS reached
    FROM bill_facts b
), failing AS (
    SELECT sheet_id, expediente
    FROM conditions JOIN described ON NOT coalesce(CASE
        WHEN param = 'strTipo' THEN tipo = wanted
        WHEN param = 'strCamIni' THEN iniciado_en = wanted
        WHEN param = 'strLey' THEN ley = wanted
        WHEN param = 'strNumExpOrig' THEN origin = upper(wanted)
        WHEN param = 'strNumExp' THEN number = wanted_number
        WHEN param = 'strNumExpAnio' THEN anio = wanted_number
        WHEN param = 'strOrdenDelDiaNro' THEN agenda_parts[1] = wanted_number
        WHEN param = 'strOrdenDelDiaAnio' THEN agenda_parts[2] = wanted_number
        WHEN param = 'strFechaInicio' THEN filed_on >= wanted_day
        WHEN param = 'strFechaFin' THEN filed_on <= wanted_day
        WHEN param = 'strFirmante' THEN list_bool_or([contains(x, wanted) FOR x IN names])
        WHEN param = 'strComision' THEN list_bool_or([contains(x, wanted) FOR x IN desks])
        WHEN regexp_full_match(param, 'str(Dictamen|Aprobado)(Diputados|Senado)')
            THEN list_contains(reached, param)
        ELSE true END, false)
), wishes AS (
    SELECT sheet_id, list(keyword ORDER BY place) FILTER (keyword IS NOT NULL) AS wished
    FROM (SELECT DISTINCT sheet_id FROM search_params) LEFT JOIN sheet_keywords USING (sheet_id)
    GROUP BY sheet_id
), titled AS (
    SELECT sheet_id, expediente, tipo, anio,
        coalesce([k FOR k IN wished IF contains(lower(titulo), lower(k))], []) AS keywords
    FROM wishes JOIN bill_facts
        ON wished IS NULL OR list_bool_or([contains(lower(titulo), lower(k)) FOR k IN wished])
)
SELECT * FROM titled ANTI JOIN failing USING (sheet_id, expediente)
