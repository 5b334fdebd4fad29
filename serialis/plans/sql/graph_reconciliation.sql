WITH
kept AS (SELECT DISTINCT * FROM graph_listing),
delivered AS (
    SELECT DISTINCT journal_ids, title, languages, publisher, seal, license, apc FROM listing
)
SELECT journal_ids,
    count(*) FILTER (side = 'graph') AS stored_versions,
    count(*) FILTER (side = 'rows') AS delivered_versions,
    count(*) FILTER (side = 'both') AS common_versions,
    CASE
        WHEN delivered_versions = 0 THEN 'store_only'
        WHEN stored_versions = 0 THEN 'rows_only'
        WHEN common_versions = greatest(stored_versions, delivered_versions) THEN 'same'
        ELSE 'different'
    END AS status
FROM (
    SELECT journal_ids, 'graph' AS side FROM kept
    UNION ALL
    SELECT journal_ids, 'rows' FROM delivered
    UNION ALL
    SELECT journal_ids, 'both' FROM (SELECT * FROM kept INTERSECT SELECT * FROM delivered)
)
WHERE journal_ids <> ''
GROUP BY journal_ids
