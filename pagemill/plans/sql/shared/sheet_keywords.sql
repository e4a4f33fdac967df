-- Each sheet's distinct keywords with their first place in the cell.
WITH items AS (
    SELECT sheet_id, generate_subscripts(parts, 1) AS place,
        regexp_replace(unnest(parts), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS keyword
    FROM (SELECT *, string_split(form_text, ',') AS parts FROM sheet_values)
    WHERE param = 'strPalabras'
)
SELECT sheet_id, keyword, min(place) AS place FROM items WHERE keyword <> '' GROUP BY ALL
