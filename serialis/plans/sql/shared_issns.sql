SELECT issn, count(*) AS journal_count,
    count(DISTINCT lower(trim(title, white_space))) AS title_count,
    first(journal_ids ORDER BY source_no, row_id) AS first_journal_ids
FROM journals JOIN journal_issns USING (journal_ids), rules
GROUP BY issn
HAVING journal_count > 1
