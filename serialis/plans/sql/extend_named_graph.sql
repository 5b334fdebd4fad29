SELECT * FROM subject_listing
UNION ALL
SELECT concat_ws('-', 'journal', 1, source_no, row_id),
    journal_ids, title, languages, publisher, seal, license, apc
FROM listing
