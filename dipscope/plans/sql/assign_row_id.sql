SELECT row_number() OVER (
        ORDER BY date NULLS LAST, store_id NULLS LAST, product_name NULLS LAST, shift NULLS LAST,
            units_sold NULLS LAST
    ) AS id,
    date, store_id, product_name, shift, units_sold
FROM shift_counts
