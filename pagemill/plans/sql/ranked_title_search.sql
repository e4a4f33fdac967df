WITH terms AS (
    SELECT DISTINCT sheet_id, lower(unnest(regexp_extract_all(keyword, '\pL+'))) AS term
    FROM sheet_keywords
), uses AS (
    SELECT expediente, lower(unnest(regexp_extract_all(titulo, '\pL+'))) AS term FROM bills
), postings AS (
    SELECT expediente, term, count(*) AS tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY expediente) AS len,
        count(DISTINCT expediente) OVER () AS n,
        sum(count(*)) OVER () AS all_words
    FROM uses GROUP BY expediente, term
), scores AS (
    SELECT sheet_id, expediente,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * len::DOUBLE / (all_words / n)))) AS score
    FROM terms JOIN postings USING (term) GROUP BY ALL
)
SELECT sheet_id,
    row_number() OVER (
        PARTITION BY sheet_id ORDER BY round(score, 6) DESC, expediente)::INTEGER AS rank,
    expediente, score
FROM scores QUALIFY rank <= 20
