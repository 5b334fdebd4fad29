-- Subjects are those of the first delivery that is added to a graph.
SELECT min(row_id) AS row_id, 'journal-1-' || min(row_id) AS subject,
    journal_ids, title, languages, publisher, seal, license, apc
FROM listing
ANTI JOIN graph_listing USING (journal_ids, title, languages, publisher, seal, license, apc)
GROUP BY ALL
