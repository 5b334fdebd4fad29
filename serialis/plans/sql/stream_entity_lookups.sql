SELECT DISTINCT request_id, lookup_id,
    CASE WHEN journal_ids IS NOT NULL THEN 'journal' ELSE coalesce(kind, 'none') END AS kind,
    coalesce(journal_ids, lower(name)) AS resolved_id
FROM lookup_requests
LEFT JOIN journal_hits USING (lookup_id)
LEFT JOIN name_answers USING (lookup_id)
