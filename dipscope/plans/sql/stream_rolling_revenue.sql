WITH windowed AS (
    SELECT *, date - unnest(generate_series(0, 6))::INTEGER AS first_date
    FROM shift_counts JOIN stores USING (store_id) JOIN products USING (product_name)
    WHERE date IS NOT NULL AND units_sold IS NOT NULL
)
SELECT region, category, first_date, first_date + 6 AS last_date, count(*) AS row_count,
    sum(units_sold)::BIGINT AS total_units, sum(units_sold * unit_price)::DOUBLE AS total_revenue
FROM windowed
GROUP BY region, category, first_date
