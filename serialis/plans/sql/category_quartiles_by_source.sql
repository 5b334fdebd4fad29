SELECT source_no, category_key, record_count, quartile_count, quartile FROM source_categories
