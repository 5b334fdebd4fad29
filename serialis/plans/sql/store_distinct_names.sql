SELECT 'category' AS kind, category AS name FROM category_store
UNION
SELECT 'area', area FROM category_store
