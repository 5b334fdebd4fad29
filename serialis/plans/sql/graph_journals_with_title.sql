SELECT * FROM graph_listing WHERE contains(lower(title), 'journal of')
