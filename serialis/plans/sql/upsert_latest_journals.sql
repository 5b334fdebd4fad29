SELECT source_no, journal_ids, title, languages, publisher, seal, license, apc, row_id, updated_at
FROM listing WHERE identified
QUALIFY row_number() OVER (
    PARTITION BY source_no, journal_ids ORDER BY updated_at DESC NULLS LAST, row_id DESC
) = 1
