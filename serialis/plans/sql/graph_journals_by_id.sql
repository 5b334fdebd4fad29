SELECT lookup_id, journal_ids, title,
    list_sort(list_distinct(
        [piece FOR piece IN flatten(list(string_split(languages, ', '))) IF piece <> '']
    )) AS languages,
    publisher, seal, license, apc
FROM (SELECT lookup_id, lower(lookup_id) AS sought FROM asked_ids WHERE is_journal_id)
JOIN (SELECT *, lower(journal_ids) AS listed FROM graph_listing) ON contains(listed, sought)
GROUP BY lookup_id, journal_ids, title, publisher, seal, license, apc
