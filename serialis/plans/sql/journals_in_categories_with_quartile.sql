SELECT * FROM entities
WHERE journal_ids IN (
    SELECT journal_ids FROM journal_categories
    WHERE lower(category) = 'oncology' AND (quartile IS NULL OR quartile = 'Q1')
)
