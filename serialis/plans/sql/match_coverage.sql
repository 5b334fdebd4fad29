SELECT source_no, match_class, count(*) AS journals,
    count(*) / sum(count(*)) OVER (PARTITION BY source_no) AS share
FROM (
    SELECT source_no,
        CASE
            WHEN journal_ids IN (SELECT journal_ids FROM matches WHERE preference = 1) THEN 'whole'
            WHEN journal_ids IN (SELECT journal_ids FROM matches) THEN 'piece'
            WHEN journal_ids IN (SELECT journal_ids FROM best_overlaps) THEN 'overlap'
            ELSE 'none'
        END AS match_class
    FROM journals
)
GROUP BY source_no, match_class
