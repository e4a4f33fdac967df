SELECT expediente,
    coalesce(regexp_replace(titulo, '^[\s\pZ]+|[\s\pZ]+$|[\n\t]', '', 'g'), 'None') AS clean_title,
    regexp_replace(clean_title, '([-\]\\^$*.])', '\\\1', 'g') AS escaped_title
FROM bills
