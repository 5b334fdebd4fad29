WITH
-- The old catalogue (is_new false) and the new one are built side by side.
all_rows AS (
    SELECT * FROM (
        SELECT * EXCLUDE (subject), unnest([false, true]) AS is_new, false AS is_delivered,
            TRY_CAST(regexp_extract(subject, '\d*$') AS BIGINT) AS row_id
        FROM subject_listing
        UNION ALL BY NAME
        SELECT *, true AS is_new, true AS is_delivered FROM listing
    ), rules
    WHERE regexp_full_match(journal_ids, id_form)
),
first_rows AS (
    SELECT * FROM all_rows
    QUALIFY row_number() OVER (
        PARTITION BY is_new, journal_ids
        ORDER BY is_delivered, source_no, row_id NULLS LAST, title, publisher, seal, license, apc
    ) = 1
),
spoken AS (
    SELECT is_new, journal_ids, trim(piece, r.white_space) AS language, row_number() OVER (
        ORDER BY r.is_delivered, r.source_no, r.row_id NULLS LAST, r.languages, place
    ) AS turn
    FROM (
        SELECT *, unnest(string_split(languages, ',')) AS piece,
            generate_subscripts(string_split(languages, ','), 1) AS place
        FROM all_rows
    ) r
    JOIN first_rows USING (is_new, journal_ids, title, publisher, seal, license, apc)
    WHERE language <> ''
),
assignments AS (
    SELECT false AS is_new, 1 AS source_no, lower(journal_ids) AS ids_key, [row_no] AS turn,
        category, quartile, area
    FROM category_store WHERE category IS NOT NULL AND area IS NOT NULL
    UNION ALL
    SELECT true, source_no, ids_key, [record_id, place], category, quartile, area
    FROM entries JOIN record_areas USING (record_id, source_no)
),
used AS (
    SELECT j.is_new, journal_ids, turn, category, quartile, area
    FROM (
        SELECT is_new, journal_ids, [journal_ids] || string_split(journal_ids, ', ') AS tried,
            unnest(tried) AS candidate, generate_subscripts(tried, 1) AS preference
        FROM first_rows
    ) j
    JOIN assignments a ON a.is_new = j.is_new AND ids_key = lower(candidate)
    QUALIFY rank() OVER (PARTITION BY j.is_new, journal_ids ORDER BY source_no, preference) = 1
),
catalogues AS (
    SELECT is_new, journal_ids, {
        title: title, languages: coalesce(l.languages, []), publisher: publisher, seal: seal,
        license: license, apc: apc, categories: coalesce(categories, []),
        areas: coalesce(areas, [])
    } AS journal
    FROM first_rows
    LEFT JOIN (
        SELECT is_new, journal_ids, list(language ORDER BY turn) AS languages
        FROM (SELECT is_new, journal_ids, language, min(turn) AS turn FROM spoken GROUP BY ALL)
        GROUP BY ALL
    ) l USING (is_new, journal_ids)
    LEFT JOIN (
        SELECT is_new, journal_ids,
            list({id: category, quartile: quartile} ORDER BY category) AS categories
        FROM (
            SELECT is_new, journal_ids, category, last(quartile ORDER BY turn) AS quartile
            FROM used GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (is_new, journal_ids)
    LEFT JOIN (
        SELECT is_new, journal_ids, list(DISTINCT area ORDER BY area) AS areas
        FROM used GROUP BY ALL
    ) USING (is_new, journal_ids)
)
SELECT journal_ids, unnest(later.journal), CASE
    WHEN earlier.is_new IS NULL THEN 'added'
    WHEN earlier.journal IS NOT DISTINCT FROM later.journal THEN 'unchanged'
    ELSE 'updated'
END AS change
FROM (FROM catalogues WHERE is_new) later
LEFT JOIN (FROM catalogues WHERE NOT is_new) earlier USING (journal_ids)
