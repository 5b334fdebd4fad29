SELECT 'category' AS matched_on, * EXCLUDE (row_no) FROM category_store
WHERE lower(category) = 'oncology'
UNION
SELECT 'area', * EXCLUDE (row_no) FROM category_store WHERE lower(area) = 'computing'
UNION
SELECT 'journal_ids', * EXCLUDE (row_no) FROM category_store WHERE journal_ids = '0000-0000'
