SELECT source_no, ids_key, category, count(DISTINCT [quartile]) AS quartile_count,
    last(quartile ORDER BY record_id, place) AS winning_quartile
FROM entries WHERE ids_key <> ''
GROUP BY source_no, ids_key, category
HAVING quartile_count > 1
