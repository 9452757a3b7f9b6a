-- load_category_lookup: restated in plain SQL over the raw tables.
SELECT category_id, category_name FROM category_codes
