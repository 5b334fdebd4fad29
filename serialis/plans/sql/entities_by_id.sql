WITH used AS (
    SELECT lookup_id, record_id
    FROM asked_candidates JOIN records ON ids_key = candidate
    QUALIFY rank() OVER (PARTITION BY lookup_id ORDER BY source_no, preference) = 1
)
SELECT lookup_id,
    CASE WHEN journal_ids IS NOT NULL THEN 'journal' ELSE coalesce(kind, 'none') END AS kind,
    journal_ids, title, languages, publisher, seal, license, apc,
    CASE WHEN journal_ids IS NOT NULL THEN coalesce(categories, []) END AS categories,
    CASE WHEN journal_ids IS NOT NULL THEN coalesce(areas, []) END AS areas,
    name, quartile
FROM asked_ids
LEFT JOIN journal_answers USING (lookup_id)
LEFT JOIN name_answers USING (lookup_id)
LEFT JOIN (
    SELECT lookup_id, list({id: category, quartile: quartile} ORDER BY category) AS categories
    FROM (
        SELECT lookup_id, category, last(quartile ORDER BY record_id, place) AS quartile
        FROM used JOIN entries USING (record_id)
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (lookup_id)
LEFT JOIN (
    SELECT lookup_id, list(DISTINCT area ORDER BY area) AS areas
    FROM used JOIN record_areas USING (record_id)
    GROUP BY ALL
) USING (lookup_id)
