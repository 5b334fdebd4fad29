SELECT journal_ids, source_no, title, publisher, license FROM diamonds
