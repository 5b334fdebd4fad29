WITH
required(predicate) AS (
    VALUES ('rdf:type'), ('schema:identifier'), ('schema:name'), ('schema:inLanguage'),
        ('schema:publisher'), ('schema:hasDOAJSeal'), ('schema:license'), ('schema:hasAPC')
),
audited AS (
    SELECT subject FROM triples
    EXCEPT
    SELECT subject FROM triples WHERE predicate = 'rdf:type'
    UNION
    SELECT subject FROM triples WHERE predicate = 'rdf:type' AND object_value = 'schema:Periodical'
)
SELECT subject, predicate, count(object_value) AS value_count,
    if(value_count = 0, 'missing', 'multiple') AS problem
FROM (SELECT * FROM audited, required) LEFT JOIN triples USING (subject, predicate)
GROUP BY subject, predicate
HAVING value_count <> 1
