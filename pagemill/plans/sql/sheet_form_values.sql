SELECT sheet_id, param, row_no, kind, form_text,
    regexp_full_match(param, 'str(Palabras|Tipo|CamIni|Ley|Firmante|Comision|NumExp(|Orig|Anio)'
        || '|Fecha(Inicio|Fin)|OrdenDelDia(Nro|Anio)|(Dictamen|Aprobado)(Diputados|Senado)'
        || '|Mostrar(Tramites|Dictamenes|Firmantes|Comisiones))') AS is_known
FROM sheet_values
