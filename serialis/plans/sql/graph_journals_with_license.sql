SELECT * FROM graph_listing
WHERE contains(lower(license), 'cc by-nc') OR contains(lower(license), 'cc0')
