SELECT DISTINCT area, category FROM category_store
WHERE category ILIKE 'oncology' OR category ILIKE '% (general)' OR category ILIKE '%ecolog_'
