SELECT journal_ids, source_no AS category_source_no, record_count, categories, areas
FROM (SELECT journal_ids, source_no, count(*) AS record_count FROM best_overlaps GROUP BY ALL)
JOIN overlap_subjects USING (journal_ids)
