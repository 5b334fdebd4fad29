SELECT * FROM graph_listing WHERE seal
