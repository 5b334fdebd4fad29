SELECT category_key, category, quartile FROM category_names
WHERE category_key IN (SELECT lower(category) FROM entries WHERE quartile IN ('Q1', 'Q2'))
