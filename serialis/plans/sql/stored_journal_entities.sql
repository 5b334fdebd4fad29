WITH
graph_rows AS (
    SELECT subject_listing.*, TRY_CAST(regexp_extract(subject, '\d*$') AS BIGINT) AS row_id
    FROM subject_listing, rules WHERE regexp_full_match(journal_ids, id_form)
),
first_rows AS (
    SELECT * FROM graph_rows
    QUALIFY row_number() OVER (
        PARTITION BY journal_ids ORDER BY row_id NULLS LAST, title, publisher, seal, license, apc
    ) = 1
),
spoken AS (
    SELECT journal_ids, trim(piece, white_space) AS language,
        row_number() OVER (ORDER BY r.row_id NULLS LAST, r.languages, place) AS turn
    FROM (
        SELECT *, unnest(string_split(languages, ',')) AS piece,
            generate_subscripts(string_split(languages, ','), 1) AS place
        FROM graph_rows, rules
    ) r
    JOIN first_rows USING (journal_ids, title, publisher, seal, license, apc)
    WHERE language <> ''
),
used AS (
    SELECT j.journal_ids, row_no, category, quartile, area
    FROM (
        SELECT journal_ids, [journal_ids] || string_split(journal_ids, ', ') AS tried,
            unnest(tried) AS candidate, generate_subscripts(tried, 1) AS preference
        FROM first_rows
    ) j
    JOIN category_store s ON lower(s.journal_ids) = lower(candidate)
    WHERE category IS NOT NULL AND area IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY j.journal_ids ORDER BY preference) = 1
)
SELECT journal_ids, title, coalesce(l.languages, []) AS languages, publisher, seal, license, apc,
    coalesce(categories, []) AS categories, coalesce(areas, []) AS areas
FROM first_rows
LEFT JOIN (
    SELECT journal_ids, list(language ORDER BY turn) AS languages
    FROM (SELECT journal_ids, language, min(turn) AS turn FROM spoken GROUP BY ALL)
    GROUP BY ALL
) l USING (journal_ids)
LEFT JOIN (
    SELECT journal_ids, list({id: category, quartile: quartile} ORDER BY category) AS categories
    FROM (
        SELECT journal_ids, category, last(quartile ORDER BY row_no) AS quartile
        FROM used GROUP BY ALL
    )
    GROUP BY ALL
) USING (journal_ids)
LEFT JOIN (
    SELECT journal_ids, list(DISTINCT area ORDER BY area) AS areas FROM used GROUP BY ALL
) USING (journal_ids)
