SELECT row_id, journal_ids, identified AS valid,
    list_sort(list_distinct([
        CASE WHEN journal_ids = '' THEN 'no_id' WHEN NOT identified THEN 'bad_id' END,
        CASE WHEN trim(l.title, white_space) = '' THEN 'blank_title' END,
        CASE WHEN trim(l.languages, white_space) = '' THEN 'blank_languages' END,
        CASE WHEN trim(l.license, white_space) = '' THEN 'blank_license' END,
        CASE WHEN lower(coalesce(r.apc, '')) NOT IN ('yes', 'no') THEN 'unclear_apc' END,
        CASE WHEN lower(coalesce(r.seal, '')) NOT IN ('yes', 'no') THEN 'unclear_seal' END
    ])) AS violations
FROM listing l JOIN journal_rows r USING (row_id), rules
