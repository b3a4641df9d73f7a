WITH $delivery
SELECT row_number() OVER (ORDER BY file_name, line_no) AS id,
    date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost
FROM good_lines SEMI JOIN good_files USING (file_name)
