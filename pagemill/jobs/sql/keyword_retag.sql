SELECT expediente, keyword,
    coalesce(contains(lower(titulo), lower(keyword)), false) AS in_title,
    coalesce(contains(lower(sumario), lower(keyword)), false) AS in_summary,
    NOT list_contains(tags, keyword) AS is_new
FROM bill_facts JOIN (SELECT DISTINCT keyword FROM sheet_keywords)
    ON contains(lower(titulo), lower(keyword)) OR contains(lower(sumario), lower(keyword))
