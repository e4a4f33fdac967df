WITH tagged AS (
    SELECT expediente, (generate_subscripts(tags, 1) - 1)::INTEGER AS ord, unnest(tags) AS keyword
    FROM bill_facts
), heads AS (
    SELECT expediente, 0 AS ord, tipo, titulo, iniciado_en, estado, ley, link_url, sumario
    FROM bill_facts
)
SELECT DISTINCT *
FROM tagged
    FULL JOIN heads USING (expediente, ord)
    FULL JOIN bill_signers USING (expediente, ord)
    FULL JOIN bill_referrals USING (expediente, ord)
    FULL JOIN bill_steps USING (expediente, ord)
WHERE expediente IN (SELECT expediente FROM bills)
