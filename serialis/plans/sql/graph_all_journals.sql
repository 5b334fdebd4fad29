SELECT * FROM graph_listing
