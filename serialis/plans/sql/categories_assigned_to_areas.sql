SELECT category_key, category, quartile FROM category_names
WHERE category_key IN (
    SELECT lower(category) FROM entries JOIN record_areas USING (record_id)
    WHERE lower(area) IN ('clinical care', 'letters, arts and memory')
)
