SELECT * FROM graph_listing WHERE apc
