WITH counts AS (
    SELECT column_name,
        CASE WHEN cell NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN cell END AS filled,
        count(*) AS cells
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, source_no, updated_at))::TEXT FROM journal_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(cells), 0)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (filled IS NOT NULL), 0)::BIGINT AS non_null,
    count(filled) AS unique_count,
    first(filled ORDER BY cells DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (filled IS NOT NULL), 0) AS top_count,
    data_type
FROM (
    VALUES ('title', 'string'), ('issn', 'string'), ('eissn', 'string'), ('languages', 'string'),
        ('publisher', 'string'), ('seal', 'string'), ('license', 'string'), ('apc', 'string'),
        ('article_count', 'bigint'), ('review_weeks', 'int')
) AS profiled(column_name, data_type)
LEFT JOIN counts USING (column_name)
GROUP BY column_name, data_type
