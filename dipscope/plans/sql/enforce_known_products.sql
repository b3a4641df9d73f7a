SELECT store_id, date, count(*) AS offered_rows,
    count(*) FILTER (unit_price IS NULL) AS unknown_rows,
    min(product_name) FILTER (unit_price IS NULL) AS first_unknown,
    unknown_rows = 0 AS accepted,
    if(accepted, offered_rows, 0) AS priced_rows,
    if(accepted, coalesce(sum(units_sold * unit_price), 0), 0)::DOUBLE AS priced_revenue
FROM shift_counts LEFT JOIN products USING (product_name)
GROUP BY store_id, date
