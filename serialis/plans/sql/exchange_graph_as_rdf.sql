WITH
terms AS (
    SELECT *, [
        '<' || CASE
            WHEN starts_with(name, 'rdf:')
                THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#' || url_encode(name[5:])
            WHEN starts_with(name, 'schema:') THEN 'https://schema.org/' || url_encode(name[8:])
            ELSE 'https://example.org/res/' || url_encode(name)
        END || '>'
        FOR name IN [subject, predicate, object_value]
    ] AS iris,
    replace(replace(replace(replace(object_value, '\', '\\'), '"', '\"'), chr(10), '\n'),
        chr(13), '\r') AS escaped
    FROM triples
)
SELECT subject, predicate, object_value, concat_ws(' ', iris[1], iris[2], CASE
    WHEN predicate = 'rdf:type' THEN iris[3]
    WHEN predicate IN ('schema:hasDOAJSeal', 'schema:hasAPC') AND object_value IN ('true', 'false')
        THEN '"' || object_value || '"^^<http://www.w3.org/2001/XMLSchema#boolean>'
    ELSE '"' || escaped || '"'
END, '.') AS line
FROM terms
