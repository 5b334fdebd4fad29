SELECT DISTINCT search_id, lower(if(search_kind = 'category_areas', area, category)) AS name_key
FROM searches
JOIN (
    SELECT DISTINCT category, quartile, area FROM entries JOIN record_areas USING (record_id)
) ON CASE search_kind
    WHEN 'quartile_categories' THEN quartiles = [] OR quartile IN quartiles
    WHEN 'area_categories' THEN areas = [] OR lower(area) IN areas
    WHEN 'category_areas' THEN categories = [] OR lower(category) IN categories
END
