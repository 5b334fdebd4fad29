SELECT journal_ids,
    array_to_string([trim(piece, white_space) FOR piece IN string_split(journal_ids, ',')], ', ')
        AS ids_text,
    title, coalesce(array_to_string(languages, ', '), '') AS languages,
    publisher, seal, license, apc
FROM entities, rules
