WITH signed AS (
    SELECT firmante, tags, count(*) OVER (PARTITION BY firmante) AS n_signed
    FROM (SELECT DISTINCT expediente, firmante FROM bill_signers) JOIN bill_facts USING (expediente)
    WHERE firmante IS NOT NULL
), counts AS (
    SELECT keyword, firmante, n_signed, count(*) AS n_bills
    FROM (SELECT unnest(tags) AS keyword, firmante, n_signed FROM signed) GROUP BY ALL
)
SELECT keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY n_bills DESC, firmante)::INTEGER AS rank,
    firmante, n_bills, n_bills / n_signed AS focus
FROM counts QUALIFY rank <= 10
