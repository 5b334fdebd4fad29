SELECT area_key,
    row_number() OVER (PARTITION BY area_key ORDER BY count(*) DESC, publisher)::INT AS position,
    publisher, count(*) AS journals
FROM journals JOIN journal_area_keys USING (journal_ids)
WHERE NOT apc AND publisher <> ''
GROUP BY area_key, publisher
QUALIFY position <= 10
