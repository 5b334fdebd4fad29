SELECT journal_ids, 'category' AS kind, category AS name, quartile FROM journal_categories
UNION ALL
SELECT journal_ids, 'area', area, NULL FROM journal_areas
