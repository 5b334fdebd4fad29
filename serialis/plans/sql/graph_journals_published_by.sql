SELECT * FROM graph_listing WHERE contains(lower(publisher), 'universit')
