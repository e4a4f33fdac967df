WITH forms AS (
    SELECT sheet_id, list({param: param, form_text: form_text} ORDER BY param) AS form
    FROM sheet_values
    WHERE param <> 'strPalabras' AND
    regexp_full_match(param, 'str(Palabras|Tipo|CamIni|Ley|Firmante|Comision|NumExp(|Orig|Anio)'
        || '|Fecha(Inicio|Fin)|OrdenDelDia(Nro|Anio)|(Dictamen|Aprobado)(Diputados|Senado)'
        || '|Mostrar(Tramites|Dictamenes|Firmantes|Comisiones))')
    GROUP BY sheet_id
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY place) - 1)::INTEGER AS seq,
    coalesce(keyword, '') AS keyword, coalesce(form, []) AS form
FROM harvest_runs LEFT JOIN sheet_keywords USING (sheet_id) LEFT JOIN forms USING (sheet_id)
