SELECT category_key, category, quartile FROM category_names
