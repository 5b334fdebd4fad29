SELECT 'journal-' || row_id AS subject,
    unnest([
        'rdf:type', 'schema:identifier', 'schema:name', 'schema:inLanguage', 'schema:publisher',
        'schema:hasDOAJSeal', 'schema:license', 'schema:hasAPC'
    ]) AS predicate,
    unnest([
        'schema:Periodical', journal_ids, title, languages, publisher,
        seal::TEXT, license, apc::TEXT
    ]) AS object_value
FROM listing
