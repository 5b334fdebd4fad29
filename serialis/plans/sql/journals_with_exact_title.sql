SELECT * EXCLUDE (updated_at) FROM journal_rows WHERE title = 'Revista de Talvenia'
