SELECT publisher, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, publisher) AS count_position,
    row_number() OVER (ORDER BY publisher) AS name_position
FROM journal_rows WHERE publisher <> ''
GROUP BY publisher
