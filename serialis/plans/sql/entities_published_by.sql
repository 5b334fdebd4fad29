SELECT * FROM entities
WHERE journal_ids IN (SELECT journal_ids FROM listing WHERE contains(lower(publisher), 'quorvane'))
