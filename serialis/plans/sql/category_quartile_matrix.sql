SELECT category,
    count(*) FILTER (quartile = 'Q1') AS q1,
    count(*) FILTER (quartile = 'Q2') AS q2,
    count(*) FILTER (quartile = 'Q3') AS q3,
    count(*) FILTER (quartile = 'Q4') AS q4,
    count(*) FILTER (quartile IS NULL) AS unranked,
    count(*) FILTER (quartile NOT IN ('Q1', 'Q2', 'Q3', 'Q4')) AS other_rank,
    count(*) AS journals
FROM journal_categories GROUP BY category
