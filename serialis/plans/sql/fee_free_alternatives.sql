WITH subjects AS (
    SELECT journal_ids, title, apc, lower(category) AS subject,
        count(*) OVER (PARTITION BY journal_ids) AS size,
        count_if(bool_or(quartile = 'Q1') IS TRUE) OVER (PARTITION BY journal_ids) AS q1_categories
    FROM journal_categories JOIN journals USING (journal_ids)
    GROUP BY journal_ids, title, apc, subject
),
pairs AS (
    SELECT charging.journal_ids, free.journal_ids AS alternative_ids,
        free.title AS alternative_title, count(*)::INT AS shared_categories,
        count(*) / (any_value(charging.size + free.size) - count(*)) AS similarity,
        free.q1_categories::INT AS q1_categories
    FROM subjects charging JOIN subjects free USING (subject)
    WHERE charging.apc AND NOT free.apc
    GROUP BY ALL
)
SELECT journal_ids,
    row_number() OVER (
        PARTITION BY journal_ids ORDER BY similarity DESC, q1_categories DESC, alternative_ids
    )::INT AS position,
    * EXCLUDE (journal_ids)
FROM pairs
QUALIFY position <= 3
