SELECT date, store_id, product_name, shift, units_sold FROM shift_counts
