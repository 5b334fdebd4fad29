SELECT DISTINCT area, category FROM category_store
WHERE area ILIKE 'clinical care' OR area ILIKE '%and mem%' OR area ILIKE 'comp_ting'
