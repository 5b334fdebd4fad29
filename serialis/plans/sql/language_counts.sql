SELECT language_key, count(*) AS journals, count(*) FILTER (NOT apc) AS diamond_journals,
    count(*) FILTER (len(accepted) = 1) AS sole_language_journals
FROM (
    SELECT apc, list_distinct([lower(x) FOR x IN languages]) AS accepted,
        unnest(accepted) AS language_key
    FROM entities
)
GROUP BY language_key
