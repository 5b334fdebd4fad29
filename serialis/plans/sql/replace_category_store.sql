SELECT source_no, 'cat-' || record_id AS internal_id, cat_pos::INT AS cat_pos,
    (generate_subscripts(areas, 1) - 1)::INT AS area_pos,
    coalesce(array_to_string(identifiers, ', '), '') AS journal_ids,
    entry.id AS category, entry.quartile AS quartile, unnest(areas) AS area
FROM (
    SELECT *, unnest(categories) AS entry, generate_subscripts(categories, 1) - 1 AS cat_pos
    FROM category_records
)
