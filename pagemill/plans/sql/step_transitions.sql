WITH moves AS (
    SELECT movimiento AS from_step, lead(movimiento) OVER history AS to_step,
        lead(step_date) OVER history - step_date AS days
    FROM dated_steps
    WHERE movimiento IS NOT NULL AND step_date IS NOT NULL
    WINDOW history AS (PARTITION BY expediente ORDER BY step_date, ord)
)
SELECT from_step, to_step, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share, avg(days) AS mean_days
FROM moves GROUP BY from_step, to_step
