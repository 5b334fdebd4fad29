SELECT name_key,
    count(DISTINCT record_id) FILTER (kind = 'category') AS category_records_count,
    count(DISTINCT record_id) FILTER (kind = 'area') AS area_records_count,
    first(kind ORDER BY source_no, kind DESC) AS resolves_to
FROM (
    SELECT lower(category) AS name_key, 'category' AS kind, source_no, record_id FROM entries
    UNION ALL
    SELECT lower(area), 'area', source_no, record_id FROM record_areas
)
GROUP BY name_key
HAVING count(DISTINCT kind) = 2
