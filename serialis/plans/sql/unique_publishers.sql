SELECT nullif(publisher, '') AS publisher, min(row_id) AS first_row_id FROM journal_rows GROUP BY 1
