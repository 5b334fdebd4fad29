WITH
-- The characters that trimming removes, and the form of a usable id string.
rules AS (
    SELECT
        (
            SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) AS codes(code)
            WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x85]')
        ) AS white_space,
        '\d{4}-\d{3,4}X?([[:space:]]*,[[:space:]]*\d{4}-\d{3,4}X?)*' AS id_form
),
listing AS (
    SELECT
        row_id,
        source_no,
        concat_ws(', ', nullif(trim(issn, white_space), ''), nullif(trim(eissn, white_space), ''))
            AS journal_ids,
        regexp_full_match(journal_ids, id_form) AS identified,
        coalesce(title, '') AS title,
        coalesce(languages, '') AS languages,
        coalesce(publisher, '') AS publisher,
        coalesce(lower(seal) = 'yes', false) AS seal,
        coalesce(license, '') AS license,
        coalesce(lower(apc) = 'yes', false) AS apc,
        updated_at
    FROM journal_rows, rules
),
journals AS (
    SELECT * FROM listing WHERE identified
    QUALIFY row_number() OVER (PARTITION BY journal_ids ORDER BY source_no, row_id) = 1
),
journal_issns AS (
    SELECT DISTINCT journal_ids, trim(piece, white_space) AS issn
    FROM (SELECT journal_ids, unnest(string_split(journal_ids, ',')) AS piece FROM journals), rules
),
row_languages AS (
    SELECT * EXCLUDE (white_space, id_form), trim(piece, white_space) AS language
    FROM (
        SELECT *, unnest(string_split(languages, ',')) AS piece,
            generate_subscripts(string_split(languages, ','), 1) AS place
        FROM listing
    ), rules
    WHERE language <> ''
),
journal_languages AS (
    SELECT journal_ids, list(language ORDER BY first_seen) AS languages
    FROM (
        SELECT journal_ids, language, min([r.source_no, r.row_id, place]) AS first_seen
        FROM row_languages r
        JOIN journals USING (journal_ids, title, publisher, seal, license, apc)
        GROUP BY ALL
    )
    GROUP BY ALL
),
records AS (
    SELECT *, lower(coalesce(array_to_string(identifiers, ', '), '')) AS ids_key
    FROM category_records
    WHERE list_count([entry.id FOR entry IN categories]) > 0 AND list_count(areas) > 0
),
entries AS (
    SELECT record_id, source_no, ids_key, place, entry.id AS category, entry.quartile AS quartile
    FROM (
        SELECT *, unnest(categories) AS entry, generate_subscripts(categories, 1) AS place
        FROM records
    )
    WHERE entry.id IS NOT NULL
),
record_areas AS (
    SELECT * FROM (SELECT record_id, source_no, unnest(areas) AS area FROM records)
    WHERE area IS NOT NULL
),
-- Every record that equals a journal's id string (preference 1) or one of its pieces.
matches AS (
    SELECT journal_ids, preference, source_no, record_id
    FROM (
        SELECT journal_ids, unnest(tried) AS candidate, generate_subscripts(tried, 1) AS preference
        FROM (
            SELECT journal_ids, [journal_ids] || string_split(journal_ids, ', ') AS tried
            FROM journals
        )
    )
    JOIN records ON ids_key = lower(candidate)
),
best_matches AS (
    SELECT journal_ids, record_id FROM matches
    QUALIFY rank() OVER (PARTITION BY journal_ids ORDER BY source_no, preference) = 1
),
best_overlaps AS (
    SELECT DISTINCT journal_ids, source_no, record_id
    FROM (SELECT *, unnest(identifiers) AS identifier FROM records, rules)
    JOIN journal_issns ON lower(issn) = lower(trim(identifier, white_space))
    QUALIFY rank() OVER (PARTITION BY journal_ids ORDER BY source_no) = 1
),
journal_categories AS (
    SELECT journal_ids, category, last(quartile ORDER BY record_id, place) AS quartile
    FROM best_matches JOIN entries USING (record_id)
    GROUP BY ALL
),
journal_areas AS (
    SELECT DISTINCT journal_ids, area FROM best_matches JOIN record_areas USING (record_id)
),
journal_area_keys AS (
    SELECT DISTINCT journal_ids, lower(area) AS area_key FROM journal_areas
),
overlap_subjects AS (
    SELECT * FROM (
        SELECT journal_ids, list({id: category, quartile: quartile} ORDER BY category) AS categories
        FROM (
            SELECT journal_ids, category, last(quartile ORDER BY record_id, place) AS quartile
            FROM best_overlaps JOIN entries USING (record_id)
            GROUP BY ALL
        )
        GROUP BY ALL
    ) JOIN (
        SELECT journal_ids, list(DISTINCT area ORDER BY area) AS areas
        FROM best_overlaps JOIN record_areas USING (record_id)
        GROUP BY ALL
    ) USING (journal_ids)
),
entities AS (
    SELECT journal_ids, title, coalesce(l.languages, []) AS languages, publisher, seal, license,
        apc, coalesce(categories, []) AS categories, coalesce(areas, []) AS areas
    FROM journals
    LEFT JOIN journal_languages l USING (journal_ids)
    LEFT JOIN (
        SELECT journal_ids, list({id: category, quartile: quartile} ORDER BY category) AS categories
        FROM journal_categories GROUP BY ALL
    ) USING (journal_ids)
    LEFT JOIN (
        SELECT journal_ids, list(area ORDER BY area) AS areas FROM journal_areas GROUP BY ALL
    ) USING (journal_ids)
),
diamonds AS (
    SELECT * FROM journals
    WHERE NOT apc
        AND journal_ids IN (
            SELECT journal_ids FROM journal_area_keys
            WHERE area_key IN ('clinical care', 'living systems')
        )
        AND journal_ids IN (
            SELECT journal_ids FROM journal_categories
            WHERE lower(category) IN ('oncology', 'field ecology')
                AND (quartile IS NULL OR quartile IN ('Q1', 'Q2'))
        )
),
source_categories AS (
    SELECT source_no, lower(category) AS category_key, min(category) AS spelling,
        count(DISTINCT record_id) AS record_count, count(DISTINCT quartile) AS quartile_count,
        CASE WHEN quartile_count <= 3 THEN string_agg(DISTINCT quartile, ', ' ORDER BY quartile) END
            AS quartile
    FROM entries GROUP BY source_no, category_key
),
category_names AS (
    SELECT source_no, category_key, spelling AS category, quartile FROM source_categories
    QUALIFY row_number() OVER (PARTITION BY category_key ORDER BY source_no) = 1
),
area_names AS (
    SELECT source_no, lower(area) AS area_key, area FROM record_areas
    QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY source_no, area) = 1
),
asked_ids AS (
    SELECT DISTINCT lookup_id, regexp_full_match(lookup_id, id_form) AS is_journal_id
    FROM lookup_requests, rules WHERE lookup_id IS NOT NULL
),
asked_candidates AS (
    SELECT lookup_id, lower(unnest(tried)) AS candidate, generate_subscripts(tried, 1) AS preference
    FROM (
        SELECT lookup_id, [lookup_id] || string_split(lookup_id, ', ') AS tried
        FROM asked_ids WHERE is_journal_id
    )
),
journal_hits AS (
    SELECT lookup_id, journal_ids, title, publisher, seal, license, apc
    FROM asked_candidates
    JOIN (SELECT *, lower(journal_ids) AS listed FROM listing) ON contains(listed, candidate)
    QUALIFY row_number() OVER (
        PARTITION BY lookup_id ORDER BY source_no, preference, listed <> candidate, row_id
    ) = 1
),
journal_answers AS (
    SELECT lookup_id, journal_ids, title, coalesce(languages, '') AS languages, publisher, seal,
        license, apc
    FROM journal_hits
    LEFT JOIN (
        SELECT lookup_id, string_agg(piece, ', ' ORDER BY first_seen) AS languages
        FROM (
            SELECT lookup_id, piece, min([source_no, row_id, place]) AS first_seen
            FROM (
                SELECT *, unnest(string_split(languages, ', ')) AS piece,
                    generate_subscripts(string_split(languages, ', '), 1) AS place
                FROM listing
            )
            JOIN journal_hits USING (journal_ids, title, publisher, seal, license, apc)
            WHERE piece <> ''
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (lookup_id)
),
name_answers AS (
    SELECT lookup_id, kind, name, quartile
    FROM asked_ids
    JOIN (
        SELECT source_no, 'category' AS kind, category AS name, quartile FROM category_names
        UNION ALL
        SELECT source_no, 'area', area, NULL FROM area_names
    ) ON lower(name) = lower(lookup_id)
    WHERE NOT is_journal_id
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY source_no, kind DESC) = 1
),
triples AS (SELECT DISTINCT * FROM journal_triples),
subject_listing AS (
    SELECT k.subject,
        i.object_value AS journal_ids, t.object_value AS title, g.object_value AS languages,
        p.object_value AS publisher, s.object_value = 'true' AS seal, l.object_value AS license,
        a.object_value = 'true' AS apc
    FROM triples k
    JOIN triples i ON i.subject = k.subject AND i.predicate = 'schema:identifier'
    JOIN triples t ON t.subject = k.subject AND t.predicate = 'schema:name'
    JOIN triples g ON g.subject = k.subject AND g.predicate = 'schema:inLanguage'
    JOIN triples p ON p.subject = k.subject AND p.predicate = 'schema:publisher'
    JOIN triples s ON s.subject = k.subject AND s.predicate = 'schema:hasDOAJSeal'
    JOIN triples l ON l.subject = k.subject AND l.predicate = 'schema:license'
    JOIN triples a ON a.subject = k.subject AND a.predicate = 'schema:hasAPC'
    WHERE k.predicate = 'rdf:type' AND k.object_value = 'schema:Periodical'
),
graph_listing AS (SELECT * EXCLUDE (subject) FROM subject_listing),
searches AS (
    SELECT search_id, search_kind, lower(coalesce(phrase, '')) AS phrase,
        coalesce([lower(x) FOR x IN areas IF x IS NOT NULL], []) AS areas,
        coalesce([lower(x) FOR x IN categories IF x IS NOT NULL], []) AS categories,
        coalesce([x FOR x IN quartiles IF x IS NOT NULL], []) AS quartiles,
        coalesce([lower(trim(x, white_space)) FOR x IN licenses IF x IS NOT NULL], []) AS licenses
    FROM saved_searches, rules
)
