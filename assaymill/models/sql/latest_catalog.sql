SELECT * FROM int_products_cleaned QUALIFY _loaded_at = max(_loaded_at) OVER ()
