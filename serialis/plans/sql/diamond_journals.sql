SELECT * FROM entities SEMI JOIN diamonds USING (journal_ids)
