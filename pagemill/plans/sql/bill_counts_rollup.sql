SELECT (3 - grouping(anio) - grouping(origin) - grouping(tipo))::INTEGER AS level,
    anio, origin AS exp_origin, tipo, count(*) AS n_bills,
    count(*) FILTER (regexp_matches(link_url, '[^\s\pZ]')) AS n_with_link,
    count(*) FILTER (regexp_matches(sumario, '[^\s\pZ]')) AS n_with_summary,
    count(ley) AS n_laws
FROM bill_facts
GROUP BY ROLLUP (anio, origin, tipo)
HAVING count(*) > 0
