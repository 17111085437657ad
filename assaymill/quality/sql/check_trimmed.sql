SELECT feed, column_name, cell AS failing_value, count(*) AS occurrences
FROM feed_cells
WHERE column_name IN ('first_name', 'last_name', 'email', 'country', 'product_name', 'category')
    AND cell <> trim(cell, ' ')
GROUP BY ALL
