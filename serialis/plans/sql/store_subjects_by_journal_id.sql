WITH used AS (
    SELECT lookup_id, category_store.*
    FROM asked_candidates JOIN category_store ON lower(journal_ids) = candidate
    WHERE regexp_full_match(lookup_id, '\d{4}-\d{3,4}X?(, \d{4}-\d{3,4}X?)*')
    QUALIFY rank() OVER (PARTITION BY lookup_id ORDER BY preference) = 1
)
SELECT lookup_id, journal_ids, coalesce(categories, []) AS categories, areas
FROM (
    SELECT lookup_id, arg_min(journal_ids, row_no) AS journal_ids,
        list_sort(list_distinct(list(area))) AS areas
    FROM used GROUP BY lookup_id
)
LEFT JOIN (
    SELECT lookup_id, list({id: category, quartile: quartile} ORDER BY category) AS categories
    FROM (
        SELECT lookup_id, category, last(quartile ORDER BY row_no) AS quartile
        FROM used WHERE category IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) USING (lookup_id)
