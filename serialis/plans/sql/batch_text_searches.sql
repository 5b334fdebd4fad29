SELECT DISTINCT search_id, journal_ids
FROM searches JOIN listing ON identified AND CASE search_kind
    WHEN 'title' THEN contains(lower(title), phrase)
    WHEN 'publisher' THEN contains(lower(publisher), phrase)
    WHEN 'license' THEN licenses = [] OR true IN [contains(lower(license), x) FOR x IN licenses]
END
