SELECT publisher, count(*) AS journals, count(*) FILTER (apc) AS apc_journals
FROM (
    SELECT * FROM listing WHERE identified
    QUALIFY row_number() OVER (
        PARTITION BY journal_ids ORDER BY updated_at DESC NULLS LAST, row_id DESC
    ) = 1
)
WHERE publisher <> ''
GROUP BY publisher
