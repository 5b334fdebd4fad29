SELECT * FROM journal_answers
