SELECT journal_ids, title, languages, publisher, seal, license, apc, o.categories, o.areas
FROM entities JOIN overlap_subjects o USING (journal_ids)
WHERE NOT apc
    AND list_has_any([lower(area) FOR area IN o.areas], ['clinical care', 'living systems'])
    AND list_has_any(
        [lower(c.id) FOR c IN o.categories IF c.quartile IS NULL OR c.quartile IN ('Q1', 'Q2')],
        ['oncology', 'field ecology']
    )
