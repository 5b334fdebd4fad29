SELECT search_id, journal_ids
FROM searches
JOIN journal_area_keys ON areas = [] OR area_key IN areas
JOIN journals USING (journal_ids)
WHERE search_kind = 'diamond' AND NOT apc
INTERSECT
SELECT search_id, journal_ids
FROM searches JOIN journal_categories ON categories = [] OR lower(category) IN categories
WHERE search_kind = 'diamond' AND (
    quartiles = [] OR quartile IS NULL OR quartile IN quartiles
    OR NOT list_has_all(['Q1', 'Q2', 'Q3', 'Q4'], quartiles)
)
