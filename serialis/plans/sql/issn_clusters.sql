WITH RECURSIVE
members AS (
    SELECT owner, upper(trim(piece, white_space)) AS issn
    FROM (
        SELECT 'row ' || row_id, unnest(string_split(journal_ids, ',')) FROM listing
        UNION ALL
        SELECT 'record ' || record_id, unnest(identifiers) FROM category_records
    ) AS pieces(owner, piece), rules
    WHERE issn SIMILAR TO '\d{4}-\d{3}[\dX]' AND issn <> '0000-0000'
),
links AS (SELECT DISTINCT a.issn, b.issn AS other FROM members a JOIN members b USING (owner)),
reached(issn, origin) AS (
    SELECT issn, issn FROM members
    UNION
    SELECT other, origin FROM reached JOIN links USING (issn) WHERE origin < other
)
SELECT issn, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY issn
