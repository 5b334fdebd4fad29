SELECT record_id, len(errors) = 0 AS valid, list_sort(errors || warnings) AS violations
FROM (
    SELECT record_id,
        list_distinct([
            CASE WHEN coalesce(len(identifiers), 0) = 0 THEN 'no_identifiers' END,
            CASE WHEN coalesce(len(categories), 0) = 0 THEN 'no_categories' END,
            CASE WHEN coalesce(len(areas), 0) = 0 THEN 'no_areas' END,
            ['null_identifier' FOR x IN identifiers IF x IS NULL][1],
            ['null_category' FOR x IN categories IF x.id IS NULL][1],
            ['null_area' FOR x IN areas IF x IS NULL][1]
        ]) AS errors,
        list_distinct([
            ['odd_identifier' FOR x IN identifiers IF x NOT SIMILAR TO '\d{4}-\d{3,4}X?'][1],
            ['odd_quartile' FOR x IN categories IF x.quartile NOT IN ('Q1', 'Q2', 'Q3', 'Q4')][1]
        ]) AS warnings
    FROM category_records
)
