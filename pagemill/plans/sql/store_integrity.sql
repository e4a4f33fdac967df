WITH child_rows AS (
    SELECT 'bill_signers' AS table_name, expediente, ord FROM bill_signers
    UNION ALL SELECT 'bill_referrals', expediente, ord FROM bill_referrals
    UNION ALL SELECT 'bill_steps', expediente, ord FROM bill_steps
), findings AS (
    SELECT table_name, expediente, 'copy' AS problem, count(*) - count(DISTINCT ord) AS n
    FROM child_rows GROUP BY ALL
    UNION ALL SELECT table_name, expediente, 'orphan', count(DISTINCT ord)
    FROM child_rows ANTI JOIN bills USING (expediente) GROUP BY ALL
    UNION ALL SELECT table_name, expediente, 'gap', max(ord) + 1 - count(DISTINCT ord)
    FROM child_rows WHERE ord >= 0 GROUP BY ALL
    UNION ALL SELECT 'bill_steps', expediente, 'bad_date', count(*)
    FROM dated_steps WHERE step_date IS NULL GROUP BY ALL
    UNION ALL SELECT 'bill_steps', expediente, 'before_filing', count(*)
    FROM dated_steps JOIN bill_facts USING (expediente) WHERE step_date < filed_on GROUP BY ALL
)
SELECT * FROM findings WHERE n > 0
