SELECT area_key, count(*) AS journals, count(*) FILTER (NOT apc) AS diamond_journals,
    count(*) FILTER (seal) AS sealed_journals, count(DISTINCT nullif(publisher, '')) AS publishers,
    diamond_journals / count(*) AS diamond_share
FROM journals JOIN journal_area_keys USING (journal_ids)
GROUP BY area_key
