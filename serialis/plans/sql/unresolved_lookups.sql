SELECT lookup_id,
    CASE
        WHEN lookup_id IS NULL THEN 'no_id'
        WHEN is_journal_id THEN 'unknown_journal'
        ELSE 'unknown_name'
    END AS reason,
    count(DISTINCT request_id) AS requests
FROM lookup_requests
LEFT JOIN asked_ids USING (lookup_id)
ANTI JOIN journal_hits USING (lookup_id)
ANTI JOIN name_answers USING (lookup_id)
GROUP BY ALL
