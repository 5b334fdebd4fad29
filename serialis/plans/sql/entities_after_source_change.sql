WITH
first_rows AS (
    SELECT * FROM listing WHERE identified
    QUALIFY row_number() OVER (PARTITION BY journal_ids ORDER BY source_no DESC, row_id) = 1
),
used AS (
    SELECT journal_ids, record_id FROM matches
    QUALIFY rank() OVER (PARTITION BY journal_ids ORDER BY source_no DESC, preference) = 1
)
SELECT journal_ids, title, coalesce(l.languages, []) AS languages, publisher, seal, license, apc,
    coalesce(categories, []) AS categories, coalesce(areas, []) AS areas
FROM first_rows
LEFT JOIN (
    SELECT journal_ids, list(language ORDER BY first_seen) AS languages
    FROM (
        SELECT journal_ids, language, min([-r.source_no::BIGINT, r.row_id, place]) AS first_seen
        FROM row_languages r
        JOIN first_rows USING (journal_ids, title, publisher, seal, license, apc)
        GROUP BY ALL
    )
    GROUP BY ALL
) l USING (journal_ids)
LEFT JOIN (
    SELECT journal_ids, list({id: category, quartile: quartile} ORDER BY category) AS categories
    FROM (
        SELECT journal_ids, category, last(quartile ORDER BY record_id, place) AS quartile
        FROM used JOIN entries USING (record_id)
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (journal_ids)
LEFT JOIN (
    SELECT journal_ids, list(DISTINCT area ORDER BY area) AS areas
    FROM used JOIN record_areas USING (record_id)
    GROUP BY ALL
) USING (journal_ids)
