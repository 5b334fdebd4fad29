SELECT row_id, journal_ids, repaired_ids,
    CASE
        WHEN repaired_ids IS NULL THEN 'beyond_repair'
        WHEN repaired_ids IN (SELECT journal_ids FROM journals) THEN 'known_journal'
        ELSE 'new_journal'
    END AS outcome
FROM (
    -- Every run of digits is put in brackets, so that only whole runs can form an ISSN.
    SELECT row_id, journal_ids,
        regexp_extract_all(
            regexp_replace(upper(journal_ids), '\d+', '<\0>', 'g'),
            '<\d{4}(>[\p{Pd}\p{Zs}]<)?\d{3}(\d>|>X)'
        ) AS found,
        [regexp_replace(issn, '[^\dX]', '', 'g') FOR issn IN found] AS bare,
        nullif(array_to_string([issn[:4] || '-' || issn[5:] FOR issn IN bare], ', '), '')
            AS repaired_ids
    FROM listing WHERE NOT identified AND journal_ids <> ''
)
