SELECT DISTINCT search_id, journal_ids
FROM searches JOIN journal_categories ON categories = [] OR lower(category) IN categories
WHERE search_kind = 'in_categories' AND (
    quartiles = [] OR quartile IS NULL OR quartile IN quartiles
    OR list_has_all(quartiles, ['Q1', 'Q2', 'Q3', 'Q4'])
    OR NOT list_has_all(['Q1', 'Q2', 'Q3', 'Q4'], quartiles)
)
