WITH phrases AS (
    SELECT phrase FROM saved_searches WHERE phrase IS NOT NULL
    UNION
    SELECT lookup_id FROM asked_ids WHERE NOT is_journal_id
),
cells AS (
    SELECT row_id, journal_ids, unnest(['title', 'publisher']) AS field_name,
        unnest([lower(title), lower(publisher)]) AS text
    FROM listing
)
SELECT phrase, field_name, row_id, journal_ids
FROM (SELECT phrase, lower(phrase) AS needle FROM phrases)
JOIN cells ON contains(text, needle)
