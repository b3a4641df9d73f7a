SELECT shift_counts.*, category, unit_price::DOUBLE AS unit_price
FROM shift_counts LEFT JOIN products USING (product_name)
