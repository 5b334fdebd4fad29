SELECT DISTINCT source_no, journal_ids, title, languages, publisher, seal, license, apc FROM listing
