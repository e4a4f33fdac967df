-- The last filled line of each sheet and field.
WITH lines AS (
    SELECT *,
        CASE WHEN date_value IS NOT NULL THEN 'date'
             WHEN NOT isnan(number_value) THEN 'number'
             WHEN regexp_matches(text_value, '[^\s\pZ]') THEN 'text' END AS kind,
        CASE kind
            WHEN 'date' THEN strftime(date_value, '%d/%m/%y')
            WHEN 'number' THEN regexp_replace(printf('%.9f', number_value), '\.?0+$', '')
            ELSE text_value END AS form_text
    FROM search_params
)
SELECT *, regexp_replace(form_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped
FROM lines
WHERE param IS NOT NULL AND kind IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet_id, param)
