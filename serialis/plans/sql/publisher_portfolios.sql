SELECT totals.*, coalesce(area_count, 0) AS area_count, main_area
FROM (
    SELECT publisher, count(*) AS journals,
        count(*) FILTER (apc) AS apc_journals,
        count(*) FILTER (seal) AS sealed_journals,
        count(*) FILTER (journal_ids IN (SELECT journal_ids FROM best_matches)) AS ranked_journals,
        count(*) FILTER (
            journal_ids IN (SELECT journal_ids FROM journal_categories WHERE quartile = 'Q1')
        ) AS q1_journals
    FROM journals WHERE publisher <> '' GROUP BY publisher
) totals
LEFT JOIN (
    SELECT publisher, count(*) AS area_count, first(area_key ORDER BY n DESC, area_key) AS main_area
    FROM (
        SELECT publisher, area_key, count(*) AS n
        FROM journals JOIN journal_area_keys USING (journal_ids) GROUP BY ALL
    )
    GROUP BY publisher
) USING (publisher)
