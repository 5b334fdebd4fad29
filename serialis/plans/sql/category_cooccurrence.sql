WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS holders
    FROM (SELECT DISTINCT journal_ids, lower(category) AS name FROM journal_categories)
)
SELECT a.name AS category_a, b.name AS category_b, count(*) AS shared_journals,
    count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM held a JOIN held b ON a.journal_ids = b.journal_ids AND a.name < b.name
GROUP BY a.name, b.name, a.holders, b.holders
