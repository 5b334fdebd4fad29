SELECT * FROM entities
WHERE journal_ids IN (SELECT journal_ids FROM listing WHERE contains(lower(license), 'cc by-nc'))
    AND journal_ids IN (
        SELECT journal_ids FROM journal_area_keys WHERE area_key IN ('clinical care', 'computing')
    )
