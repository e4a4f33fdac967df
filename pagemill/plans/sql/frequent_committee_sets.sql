WITH RECURSIVE referred AS (
    SELECT DISTINCT expediente, comision FROM bill_referrals WHERE comision IS NOT NULL
), shares AS (
    SELECT *, count(DISTINCT expediente) OVER () AS n,
        count(*) OVER (PARTITION BY comision) / n AS share
    FROM referred
), subsets AS (
    SELECT expediente, [comision] AS committees, share AS expected, n FROM shares
    UNION ALL
    SELECT s.expediente, list_append(committees, comision), expected * share, s.n
    FROM subsets s JOIN shares r ON r.expediente = s.expediente AND comision > committees[-1]
)
SELECT committees, count(*) AS n_bills, count(*) / max(n) / max(expected) AS lift
FROM subsets WHERE len(committees) > 1
GROUP BY committees HAVING count(*) >= 2 AND 1000 * count(*) >= max(n)
