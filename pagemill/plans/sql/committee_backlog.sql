WITH spans AS (
    SELECT comision, filed_on, (
        SELECT min(step_date) FROM dated_steps s
        WHERE s.expediente = b.expediente AND step_date >= filed_on
            AND movimiento IN ('Dictamen', 'Archivado', 'Retirado')) AS closed_on
    FROM bill_facts b
        JOIN (SELECT DISTINCT expediente, comision FROM bill_referrals) USING (expediente)
    WHERE filed_on IS NOT NULL AND comision IS NOT NULL
), flows AS (
    SELECT comision, date_trunc('month', filed_on)::DATE AS month, 1 AS flow FROM spans
    UNION ALL
    SELECT comision, date_trunc('month', closed_on)::DATE, -1 FROM spans WHERE closed_on IS NOT NULL
)
SELECT comision, month,
    count(*) FILTER (flow = 1) AS n_opened, count(*) FILTER (flow = -1) AS n_closed,
    sum(sum(flow)) OVER (PARTITION BY comision ORDER BY month)::BIGINT AS n_pending
FROM flows GROUP BY comision, month
