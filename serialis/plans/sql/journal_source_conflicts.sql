SELECT journal_ids, field_name, count(DISTINCT cell) AS value_count,
    count(DISTINCT source_no) AS source_count, first(cell ORDER BY source_no, row_id) AS kept_value
FROM (
    SELECT *, unnest(['title', 'publisher', 'seal', 'license', 'apc']) AS field_name,
        unnest([title, publisher, seal::TEXT, license, apc::TEXT]) AS cell
    FROM listing WHERE identified
)
GROUP BY journal_ids, field_name
HAVING value_count > 1
