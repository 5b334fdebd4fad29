SELECT column_name, count(x) AS non_null, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('article_count'), ('review_weeks')) AS profiled(column_name)
LEFT JOIN (
    SELECT 'article_count' AS column_name, article_count::DOUBLE AS x FROM journal_rows
    UNION ALL
    SELECT 'review_weeks', review_weeks FROM journal_rows
) USING (column_name)
GROUP BY column_name
