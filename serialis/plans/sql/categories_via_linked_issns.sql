WITH RECURSIVE
members AS (
    SELECT row_id, upper(trim(piece, white_space)) AS issn
    FROM (SELECT row_id, unnest(string_split(journal_ids, ',')) AS piece FROM listing), rules
    WHERE issn SIMILAR TO '\d{4}-\d{3}[\dX]' AND issn <> '0000-0000'
),
links AS (SELECT DISTINCT a.issn, b.issn AS other FROM members a JOIN members b USING (row_id)),
reached(issn, category_key, hops) USING KEY (issn, category_key) AS (
    SELECT DISTINCT upper(trim(identifier, white_space)) AS holder, lower(category), 0
    FROM (SELECT *, unnest(identifiers) AS identifier FROM records, rules)
    JOIN entries USING (record_id)
    WHERE holder IN (SELECT issn FROM members)
    UNION ALL
    SELECT DISTINCT other, reached.category_key, reached.hops + 1
    FROM reached JOIN links USING (issn)
    ANTI JOIN recurring.reached known
        ON known.issn = other AND known.category_key = reached.category_key
)
SELECT * FROM reached
