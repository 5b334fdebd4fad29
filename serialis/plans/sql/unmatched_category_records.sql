SELECT record_id, source_no, coalesce(array_to_string(identifiers, ', '), '') AS identifiers_text
FROM category_records
WHERE record_id NOT IN (
    SELECT record_id
    FROM (SELECT *, unnest(identifiers) AS identifier FROM category_records, rules)
    JOIN journal_issns ON lower(issn) = lower(trim(identifier, white_space))
)
