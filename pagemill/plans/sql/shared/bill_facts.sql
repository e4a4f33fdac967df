-- Each stored bill with its key parts, main labels, filing date and cleaned keywords.
WITH entries AS (
    SELECT expediente, unnest(meta, recursive := true), generate_subscripts(meta, 1) AS place
    FROM bills
), latest AS (
    SELECT expediente, etiqueta,
        nullif(regexp_replace(valor, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS valor
    FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY expediente, etiqueta)
), labelled AS (
    SELECT expediente,
        max(valor) FILTER (etiqueta = 'Iniciado en') AS iniciado_en,
        max(valor) FILTER (etiqueta = 'Fecha') AS fecha_text,
        max(valor) FILTER (etiqueta = 'Estado') AS estado,
        max(valor) FILTER (etiqueta = 'Orden del Dia') AS agenda,
        max(valor) FILTER (etiqueta = 'Ley') AS ley
    FROM latest
    GROUP BY expediente
), items AS (
    SELECT expediente, generate_subscripts(keywords, 1) AS place,
        regexp_replace(unnest(keywords), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS item
    FROM bills
), tagged AS (
    SELECT expediente, list(item ORDER BY place) AS tags
    FROM (SELECT expediente, item, min(place) AS place FROM items WHERE item <> '' GROUP BY ALL)
    GROUP BY expediente
)
SELECT bills.*, iniciado_en, estado, agenda, ley, coalesce(tags, []) AS tags,
    TRY_CAST(regexp_extract(expediente, '^(\d+)(?:-[\pL\pN_]+-|/)\d+$', 1) AS BIGINT) AS number,
    nullif(regexp_extract(expediente, '^\d+-([\pL\pN_]+)-\d+$', 1), '') AS origin,
    TRY_CAST(regexp_extract(expediente, '^\d+(?:-[\pL\pN_]+-|/)(\d+)$', 1) AS INTEGER) AS anio,
    CASE
        WHEN regexp_full_match(fecha_text, '\d\d/\d\d/(19|20)\d\d|(19|20)\d\d-\d\d-\d\d')
        THEN try_strptime(fecha_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE
    END AS filed_on
FROM bills LEFT JOIN labelled USING (expediente) LEFT JOIN tagged USING (expediente)
