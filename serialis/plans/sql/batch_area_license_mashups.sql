SELECT DISTINCT search_id, journal_ids
FROM searches
JOIN journal_area_keys ON areas = [] OR area_key IN areas
JOIN listing USING (journal_ids)
WHERE search_kind = 'in_areas'
    AND (licenses = [] OR true IN [contains(lower(license), x) FOR x IN licenses])
