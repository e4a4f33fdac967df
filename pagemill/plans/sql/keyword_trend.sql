WITH filed AS (
    SELECT tags, date_trunc('month', filed_on)::DATE AS month,
        count(*) OVER (PARTITION BY month) AS n_filed
    FROM bill_facts WHERE filed_on IS NOT NULL
), counts AS (
    SELECT keyword, month, n_filed, count(*) AS n_bills
    FROM (SELECT unnest(tags) AS keyword, month, n_filed FROM filed) GROUP BY ALL
)
SELECT keyword, month, n_bills, n_bills / n_filed AS share, (
    SELECT sum(e.n_bills) FROM counts e
    WHERE e.keyword = c.keyword AND date_diff('month', e.month, c.month) BETWEEN 0 AND 11
)::BIGINT AS n_last_12
FROM counts c
