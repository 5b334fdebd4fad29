SELECT area_key, area FROM area_names
