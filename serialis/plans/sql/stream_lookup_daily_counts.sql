SELECT asked_at::DATE AS asked_on,
    CASE WHEN lookup_id IS NULL THEN 'missing' WHEN is_journal_id THEN 'journal' ELSE 'name' END
        AS id_kind,
    count(DISTINCT request_id) AS requests, count(DISTINCT lookup_id) AS distinct_ids
FROM lookup_requests LEFT JOIN asked_ids USING (lookup_id)
GROUP BY ALL
