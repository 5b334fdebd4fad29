WITH
earlier AS (
    SELECT lower(journal_ids) AS ids_key, category, last(quartile ORDER BY row_no) AS old_quartile
    FROM category_store WHERE category IS NOT NULL AND area IS NOT NULL
    GROUP BY ALL
),
later AS (
    SELECT ids_key, category, last(quartile ORDER BY record_id, place) AS new_quartile
    FROM (SELECT * FROM entries QUALIFY rank() OVER (PARTITION BY ids_key ORDER BY source_no) = 1)
    GROUP BY ALL
)
SELECT ids_key, category,
    CASE
        WHEN earlier.category IS NULL THEN 'added'
        WHEN later.category IS NULL THEN 'dropped'
        WHEN old_quartile IS DISTINCT FROM new_quartile THEN 'reranked'
    END AS change,
    old_quartile, new_quartile
FROM earlier FULL JOIN later USING (ids_key, category)
WHERE change IS NOT NULL AND ids_key <> ''
